"""Test analyses that SQL cannot express against brute-force references and error bounds."""

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import desc

from tests.build import YESTERDAY, response, write_tables
from tests.compare import assert_same_rows, connect, fetch_sql_rows
from tests.odd_shop import generate_edge_case_tables
from tillwatch.analysis import breakdowns, trends
from tillwatch.plans import attempts as queries
from tillwatch.plans import funnels


@pytest.fixture(scope="module")
def attempts(odd_dir):
    return sorted(
        fetch_sql_rows(odd_dir, "payment_attempts"), key=lambda row: row["attempt_no"]
    )


def group_rows(rows, key) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def assert_quantile(estimate, values, quantile):
    assert estimate in values
    assert sum(value <= estimate for value in values) >= (quantile - 0.005) * len(
        values
    )
    assert sum(value < estimate for value in values) <= (quantile + 0.005) * len(values)


def test_eventual_success_odds_match_iterated_markov_chain(spark, odd_dir, attempts):
    def get_state(row):
        return (
            "paid"
            if row["succeeded"]
            else (row["txn_type"], row["pmt_method"], row["fraud_flag"])
        )

    transitions = defaultdict(list)
    resolved = [row for row in attempts if row["succeeded"] is not None]
    for rows in group_rows(
        resolved, lambda row: (row["order_id"], row["txn_type"])
    ).values():
        path = [*map(get_state, rows), "lost"]
        for source, target in zip(path, path[1:]):
            if source != "paid":
                transitions[source].append(target)
    odds = Counter(paid=1.0)
    for _ in range(500):
        for source, targets in transitions.items():
            odds[source] = sum(odds[target] for target in targets) / len(targets)

    expected = [
        (*s, len(to), to.count("paid") / len(to), odds[s])
        for s, to in transitions.items()
    ]
    assert_same_rows(queries.eventual_success_odds(spark, odd_dir).collect(), expected)


def test_mix_adjusted_rate_matches_row_level_raking(spark, odd_dir, attempts):
    dimensions = [
        lambda row: row["pmt_method"],
        lambda row: sum(row["amount"] >= threshold for threshold in (10, 50, 100)),
        lambda row: row["txn_type"],
    ]
    target_marginals = [Counter(map(dimension, attempts)) for dimension in dimensions]
    weighted_rows = [
        row | {"weight": 1.0, "day": row["txn_time"].date()} for row in attempts
    ]
    expected = []
    for week, rows in group_rows(
        weighted_rows, lambda r: r["day"] - dt.timedelta(r["day"].weekday())
    ).items():
        for dimension, target in list(zip(dimensions, target_marginals)) * 20:
            for value, group in group_rows(rows, dimension).items():
                factor = (
                    target[value] / len(attempts) / sum(row["weight"] for row in group)
                )
                for row in group:
                    row["weight"] *= factor
        paid = [row["weight"] for row in rows if row["succeeded"]]
        total = sum(row["weight"] for row in rows)
        expected.append(
            (week, len(rows), 100 * len(paid) / len(rows), 100 * sum(paid) / total)
        )
    assert_same_rows(queries.mix_adjusted_rate(spark, odd_dir).collect(), expected)


def test_root_causes_match_brute_force_search(spark, odd_dir, attempts):
    def get_segments(row):
        amount_band = (
            "low" if row["amount"] < 10 else "mid" if row["amount"] < 100 else "high"
        )
        parts = (
            row["pmt_method"],
            str(row["txn_type"]),
            amount_band,
            str(row["txn_time"].hour // 6),
        )
        return {
            "|".join(choice) for choice in product(*([part, "*"] for part in parts))
        }

    ages = [((YESTERDAY - row["txn_time"].date()).days, row) for row in attempts]
    remaining = [
        (get_segments(row), age == 0, row["succeeded"] is False)
        for age, row in ages
        if 0 <= age <= 7
    ]
    expected = []
    for rank in range(1, 6):
        candidates = []
        for label in set().union(*(segments for segments, _, _ in remaining)):
            current = [
                failed
                for segments, is_current, failed in remaining
                if label in segments and is_current
            ]
            baseline = [
                failed
                for segments, is_current, failed in remaining
                if label in segments and not is_current
            ]
            excess = (
                sum(current) - len(current) * Fraction(sum(baseline), len(baseline))
                if baseline
                else 0
            )
            if excess > 0:
                metrics = (
                    len(current),
                    sum(current),
                    len(baseline),
                    sum(baseline),
                    float(excess),
                )
                candidates.append((-(excess**2) / len(current), label, *metrics))
        _, label, *metrics = min(candidates)
        expected.append((rank, label, *metrics))
        remaining = [row for row in remaining if label not in row[0]]
    assert_same_rows(queries.drop_root_cause_search(spark, odd_dir).collect(), expected)


def test_change_points_match_recursive_binary_segmentation(spark):
    rng = random.Random(2)
    start_date = dt.date(2024, 1, 1)
    series = {
        "steps": [
            (400, level + rng.randrange(12))
            for level in [340] * 15 + [280] * 9 + [330] * 20
        ],
        "tied": [(100, successes) for successes in (90, 90, 90, 70, 50, 50, 50)],
        "slight": [
            (10**7, successes) for successes in [8_000_000] * 5 + [8_099_999] * 5
        ],
        "short": [(100, 10), (100, 10), (0, 1), (100, 90), (100, 90), (100, 90)],
    }
    daily_counts = {
        name: [
            (start_date + dt.timedelta(2 * n), *counts)
            for n, counts in enumerate(values)
        ]
        for name, values in series.items()
    }

    def sum_counts(rows):
        return sum(row[1] for row in rows), sum(row[2] for row in rows)

    def split_series(rows):
        candidates = []
        for split_idx in range(3, len(rows) - 2):
            (n1, s1), (n2, s2) = sum_counts(rows[:split_idx]), sum_counts(
                rows[split_idx:]
            )
            shift = abs(Fraction(s1, n1) - Fraction(s2, n2))
            candidates.append(
                (Fraction(n1 * n2, n1 + n2) * shift**2, -split_idx, shift)
            )
        gain, split_idx, shift = max(candidates, default=(0, 0, 0))
        if gain > 0.5 and shift >= Fraction(1, 100):
            return split_series(rows[:-split_idx]) + split_series(rows[-split_idx:])
        return [(rows[0][0], rows[-1][0], *sum_counts(rows))]

    rates_df = spark.createDataFrame(
        [
            ("Buy", name, *day)
            for name, rows in daily_counts.items()
            for day in reversed(rows)
        ],
        "funnel string, metric string, first_date date, attempts bigint, successes bigint",
    )
    expected = [
        ("Buy", name, *segment)
        for name, rows in daily_counts.items()
        for segment in split_series([r for r in rows if r[1]])
    ]
    assert Counter(row[1] for row in expected) == {
        "steps": 3,
        "tied": 2,
        "slight": 1,
        "short": 1,
    }
    assert_same_rows(
        trends.rate_change_points(rates_df).drop("rate").collect(), expected
    )


def test_failed_order_sample_keeps_all_rows_in_small_strata(spark, odd_dir):
    expected = [
        (row["funnel"], row["pmt_method"], row["order_id"], 1.0)
        for row in fetch_sql_rows(odd_dir, "order_outcomes")
        if row["attempted"] and not row["success"] and row["order_id"] is not None
    ]
    sample_df = funnels.failed_order_sample(spark, odd_dir)
    assert_same_rows(
        sample_df.select("funnel", "pmt_method", "order_id", "weight").collect(),
        expected,
    )


def test_failed_order_sample_is_uniform_and_deterministic_per_seed(spark):
    outcomes_df = spark.range(8000).selectExpr(
        "'Buy' AS funnel",
        "string(id % 8) AS pmt_method",
        "id AS order_id",
        "true AS attempted",
        "false AS success",
    )
    sampled_rows = breakdowns.failed_order_sample(outcomes_df).collect()
    assert Counter(row.pick_no for row in sampled_rows) == dict.fromkeys(
        range(1, 51), 8
    )
    assert {(row.stratum_orders, row.weight) for row in sampled_rows} == {(1000, 20.0)}
    assert (
        0.4 < sum(row.order_id < 4000 for row in sampled_rows) / len(sampled_rows) < 0.6
    )
    reordered_df = outcomes_df.orderBy(desc("order_id")).repartition(3)
    assert_same_rows(
        breakdowns.failed_order_sample(reordered_df).collect(), sampled_rows
    )
    assert set(breakdowns.failed_order_sample(outcomes_df, seed=2).collect()) != set(
        sampled_rows
    )


def test_approx_period_orders_within_error_bounds(spark, odd_dir):
    transactions = [
        row
        for row in generate_edge_case_tables()["payment_transactions"]
        if row["txn_time"] and row["order_id"]
    ]
    estimates = {
        row[:2]: row.active_orders
        for row in queries.approx_period_orders(spark, odd_dir).collect()
    }
    for period in fetch_sql_rows(odd_dir, "comparison_periods"):
        exact_count = len(
            {
                r["order_id"]
                for r in transactions
                if period["d_start"] <= r["txn_time"].date() <= period["d_end"]
            }
        )
        estimate = estimates.pop((period["report_date"], period["period"]))
        assert abs(estimate - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )
    assert not estimates


def test_approx_amount_quantiles_within_error_bounds(spark, data_root, odd_dir):
    def get_group_key(row):
        outcome = {True: "success", False: "failure", None: "unknown"}[row["succeeded"]]
        return (
            row["txn_time"].date().replace(day=1),
            row["txn_type"],
            row["pmt_method"],
            outcome,
        )

    for data_dir in (odd_dir, f"{data_root}/sf0.01"):
        groups = group_rows(fetch_sql_rows(data_dir, "payment_attempts"), get_group_key)
        for row in queries.approx_amount_quantiles(spark, data_dir).collect():
            amounts = [attempt["amount"] for attempt in groups.pop(row[:4])]
            assert row.attempts == len(amounts)
            for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
                assert_quantile(estimate, amounts, quantile)
        assert not groups


def test_approx_arrival_lag_within_error_bounds(spark, odd_dir):
    arrivals = connect(odd_dir).sql("""
        SELECT txn_time, loaded_at,
            (SELECT min(loaded_at) FROM gateway_report WHERE token = t.token)
        FROM payment_transactions t WHERE txn_time IS NOT NULL
    """)
    lags = defaultdict(list)
    for txn_time, *arrival_times in arrivals.fetchall():
        for feed, arrival_time in zip(("log", "gateway"), arrival_times):
            if arrival_time:
                lags[feed, txn_time.date()].append(
                    (arrival_time - txn_time).total_seconds()
                )
    for row in queries.approx_arrival_lag(spark, odd_dir).collect():
        values = lags.pop(row[:2])
        assert (row.txn_count, row.max_lag) == (len(values), max(values))
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_quantile(estimate, values, quantile)
    assert not lags


def test_approx_frequent_declines_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    exact_counts = {"common": 30_000, "Common": 1_000, "": 1_000, "too rare": 499}
    messages = [
        *Counter(exact_counts).elements(),
        *map(str, range(100_000 - sum(exact_counts.values()))),
    ]
    random.Random(4).shuffle(messages)
    ignored = [response("t", "FALSE", "common"), response("t", "False", None)]
    data_dir = write_tables(
        tmp_path,
        gateway_report=[response(None, "False", m) for m in messages] + ignored,
    )
    rows = queries.approx_frequent_declines(spark, data_dir).collect()
    assert sorted(row.message for row in rows) == ["", "Common", "common"]
    assert all(row.month_declines == 100_000 for row in rows)
    assert all(abs(row.declines - exact_counts[row.message]) <= 500 for row in rows)
