"""Test the models for holdout accuracy, reproducibility and data leakage."""

import datetime as dt
import random

import numpy as np
import pandas as pd

from tests.build import parse_timestamp, response, txn, write_tables
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.odd_shop import generate_edge_case_tables
from tillwatch.jobs import scoring
from tillwatch.models import attempt_success, dunning, rate_forecast
from tillwatch.models.decline_causes import CAUSES
from tillwatch.plans import learned
from tillwatch.plans.dates import PREDICT_ATTEMPTS_FROM, PREDICT_FROM
from tillwatch.sources.tables import read_shop


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def log_loss(labels: pd.Series, probability) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def test_attempt_model_outperforms_base_rate(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    attempts = pd.DataFrame(fetch_sql_rows(data_dir, "payment_attempts"))
    is_train = attempts.txn_time.dt.date < PREDICT_ATTEMPTS_FROM
    scored = learned.attempt_success_model(spark, data_dir).toPandas()
    assert sorted(scored.txn_id) == sorted(attempts.txn_id[~is_train])
    assert scored.p_success.between(0, 1, inclusive="neither").all()

    labelled = scored.dropna().astype({"succeeded": bool})
    base_rate = attempts.succeeded[is_train].dropna().mean()
    assert area_under_curve(labelled.succeeded, labelled.p_success) >= 0.65
    assert log_loss(labelled.succeeded, labelled.p_success) < log_loss(
        labelled.succeeded, base_rate
    )


def test_attempt_history_includes_only_strictly_earlier_attempts(
    spark, odd_dir, sliced
):
    attempts = sorted(
        fetch_sql_rows(odd_dir, "payment_attempts"),
        key=lambda a: (a["txn_time"], a["txn_id"]),
    )
    for row in attempt_success.attempts_with_history(
        *read_shop(spark, odd_dir)[:3]
    ).collect():
        prior_attempts = [
            a
            for a in attempts
            if a["order_id"] == row.order_id and a["txn_time"] < row.txn_time
        ]
        if not prior_attempts:
            assert row.past is None
            continue
        assert row.past.tries == len(prior_attempts)
        assert row.past.failures == sum(a["succeeded"] is False for a in prior_attempts)
        assert row.past.last.asDict().items() <= prior_attempts[-1].items()


def test_attempt_predictions_ignore_row_order_and_current_and_future_outcomes(
    spark, odd_dir, tmp_path
):
    tables = generate_edge_case_tables()
    cutoff = parse_timestamp("04-11 10:00")
    txns = [row for row in reversed(tables["payment_transactions"]) if row["txn_time"]]
    for row in txns:
        if row["txn_time"] >= cutoff:
            row.update(is_successful=not row["is_successful"], token=None)
    modified_dir = write_tables(tmp_path, **tables | {"payment_transactions": txns})
    unaffected_ids = {row["txn_id"] for row in txns if row["txn_time"] <= cutoff}
    before, after = (
        learned.attempt_success_model(spark, data_dir)
        .select("txn_id", "p_success")
        .collect()
        for data_dir in (odd_dir, modified_dir)
    )
    assert_same_rows(
        *(
            [row for row in rows if row.txn_id in unaffected_ids]
            for rows in (before, after)
        )
    )


def test_dunning_model_ranks_recoveries(spark, data_root):
    scored = learned.dunning_recovery_model(spark, f"{data_root}/sf0.1").toPandas()
    assert scored.order_id.is_unique and scored.billing_date.min() == PREDICT_FROM
    matured = scored[scored.billing_date < dt.date(2024, 4, 1)]
    assert area_under_curve(matured.recovered, matured.p_recovered) >= 0.6


def test_failed_billings_match_dunning_recovery_counts(spark, odd_dir):
    orders = dunning.failed_billings(read_shop(spark, odd_dir)).collect()
    for day in fetch_sql_rows(odd_dir, "dunning_recovery"):
        recovered = [
            row.recovered for row in orders if row.billing_date == day["billing_date"]
        ]
        assert len(recovered) == day["order_count"] - day["paid_same_day"]
        assert sum(recovered) == day["paid_by_day_14"] - day["paid_same_day"]


def test_dunning_features_ignore_later_receipts_and_billing_counters(spark, tmp_path):
    txns = [
        txn(f"billed-{order}", order, "04-01 06:00", 0, 30, "Visa", False)
        for order in (1, 2)
    ]
    txns.append(txn("retried", 2, "04-03 06:00", 0, 15, "PayPal"))
    counters = [{"order_id": 1, "attempts": 1}, {"order_id": 2, "attempts": 2}]
    data_dir = write_tables(
        tmp_path, payment_transactions=txns, recurring_orders=counters
    )
    unrecovered, recovered = sorted(
        dunning.failed_billings(read_shop(spark, data_dir)).collect()
    )
    assert (unrecovered.recovered, recovered.recovered) == (False, True)
    assert unrecovered.traits == recovered.traits


def test_decline_classifier_accuracy_on_held_out_labels(spark, data_root):
    scored = learned.decline_cause_classifier(spark, f"{data_root}/sf0.01").toPandas()
    assert scored.token.is_unique and scored.predicted_cause.isin(CAUSES).all()
    held_out = scored[scored.held_out].dropna()
    assert (held_out.predicted_cause == held_out.reviewed_cause).mean() >= 0.85


def test_decline_classifier_uses_first_decline_and_ignores_held_out_labels(
    spark, tmp_path
):
    # The decline messages are synthetic.
    declines = [
        response("a", "False", "Balance too low", clock="02-01 10:00"),
        response("b", "False", None, clock="02-01 10:00"),
        response("b", "False", "Route down", clock="02-01 10:00"),
        response("b", "False", "Balance too low", clock="04-01 10:00"),
        *(response(token, "False", "ROUTE DOWN") for token in "cde"),
        response("approved", "True", "Route down"),
    ]
    labels = [("a", "processor"), ("a", "issuer"), ("a", "unsure"), ("b", "processor")]
    labels += [(token, "fraud_rule") for token in "cde"]
    reviews = [
        {"review_id": n, "token": t, "cause": cause}
        for n, (t, cause) in enumerate(labels)
    ]
    data_dir = write_tables(tmp_path, gateway_report=declines, decline_reviews=reviews)
    expected = [
        ("a", False, "issuer", "issuer"),
        ("b", False, "processor", "processor"),
    ]
    expected += [(token, True, "fraud_rule", "processor") for token in "cde"]
    assert_same_rows(
        learned.decline_cause_classifier(spark, data_dir).collect(), expected
    )


def test_saved_model_is_reused_until_split_date_changes(spark, tmp_path, out):
    def predict(cause: str, split_date: dt.date) -> str:
        data_dir = write_tables(
            tmp_path / f"{cause}-{split_date}",
            gateway_report=[response("a", "False", "Declined", clock="02-01 10:00")],
            decline_reviews=[{"review_id": 1, "token": "a", "cause": cause}],
        )
        return (
            scoring.score_declines(spark, data_dir, out, split_date)
            .first()
            .predicted_cause
        )

    assert predict("processor", PREDICT_FROM) == "processor"
    assert predict("fraud_rule", PREDICT_FROM) == "processor"
    assert predict("fraud_rule", dt.date(2024, 4, 1)) == "fraud_rule"


def test_forecast_outperforms_weekly_baseline_with_calibrated_intervals(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.1"
    statuses = pd.DataFrame(fetch_sql_rows(data_dir, "daily_traffic_lights"))
    days = learned.funnel_rate_forecast(spark, data_dir).toPandas().merge(statuses)
    assert (
        len(days)
        == ((statuses.attempts > 0) & (statuses.first_date >= PREDICT_FROM)).sum()
    )
    days = days[(days.attempts >= 30) & days.baseline.notna()]
    assert 0.75 <= days.rate.between(days.lower_rate, days.upper_rate).mean() <= 0.99
    assert (days.rate - days.expected_rate).abs().mean() <= (
        days.rate - days.baseline
    ).abs().mean()


def test_forecast_is_robust_to_outlier_and_tracks_level_shift(spark):
    rng, start = random.Random(1), dt.date(2024, 1, 1)
    levels = [85] * 45 + [60] + [85] * 9 + [75] * 10
    rows = [
        ("CC", n, 2000, level + rng.uniform(-1, 1)) for n, level in enumerate(levels)
    ]
    rows += [
        ("PP", 50, 1, 200.0),
        ("PP", 51, 0, None),
        ("PP", 52, 10**11, 0.0),
        ("PP", 53, 3, 100.0),
    ]
    rates_df = spark.createDataFrame(
        [
            ("Buy", metric, start + dt.timedelta(n), *values)
            for metric, n, *values in rows
        ],
        "funnel string, metric string, first_date date, attempts bigint, rate double",
    )
    forecast = rate_forecast.funnel_rate_forecast(
        rates_df, start + dt.timedelta(40)
    ).collect()
    assert all(
        0 <= row.lower_rate <= row.expected_rate <= row.upper_rate <= 100
        for row in forecast
    )
    predicted = {
        (r.first_date - start).days: r.expected_rate
        for r in forecast
        if r.metric == "CC"
    }
    assert all(abs(predicted[day] - 85) < 1.5 for day in (45, 46, 55))
    assert abs(predicted[60] - 75) < 1.5


def test_forecast_ignores_same_day_and_future_rates(spark):
    def run_forecast(num_days: int, rate_from_day_30: float) -> list:
        rates_df = spark.range(num_days).selectExpr(
            "date_add(DATE '2024-01-01', int(id)) AS first_date",
            "'Buy' AS funnel",
            "'CC' AS metric",
            "500L AS attempts",
            f"double(if(id < 30, 80 + id % 5, {rate_from_day_30})) AS rate",
        )
        forecast_df = rate_forecast.funnel_rate_forecast(rates_df, dt.date(2024, 1, 21))
        return forecast_df.where("first_date <= '2024-01-31'").drop("rate").collect()

    assert_same_rows(
        run_forecast(num_days=31, rate_from_day_30=80),
        run_forecast(num_days=60, rate_from_day_30=20),
    )


def test_message_variants_cluster_by_decline_reason(spark, tmp_path):
    # The decline messages are synthetic.
    reasons = ["balance too low", "card has expired", "no reply after 30 ms"]
    messages = [
        f"{prefix}: {reason}"
        for prefix in ("Bank refused", "Issuer said no")
        for reason in reasons
    ]
    messages += [f"BANK REFUSED:  {reason}" for reason in reasons]
    messages += [
        "Link lost: no reply after 9 ms\n" + "  at pool.worker\n" * 500,
        "",
        "残高不足",
    ]
    declines = [
        response("t", "False", message, clock="03-01 10:00")
        for message in [*messages, None]
    ]
    declines.append(response("t", "False", "Bank refused: unknown device"))
    rows = learned.decline_message_clusters(
        spark, write_tables(tmp_path, gateway_report=declines)
    ).collect()
    assert {
        row.family: (row.family_declines, row.family_first_seen.month) for row in rows
    } == {
        "bank refused: balance too low": (3, 3),
        "bank refused: card has expired": (3, 3),
        "bank refused: no reply after # ms": (4, 3),
        "bank refused: unknown device": (1, 4),
        "残高不足": (1, 3),
        "": (1, 3),
    }


def test_card_testing_and_double_charge_have_highest_anomaly_scores(spark, tmp_path):
    txns = [
        txn(f"usual-{n}", n, "10:00", 0, 20 + n % 30, "Visa", n % 5 > 0)
        for n in range(300)
    ]
    txns += [
        txn(f"probe-{n}", 1000, f"10:00:{n:02d}", 0, 1, "Visa", False)
        for n in range(40)
    ]
    txns += [txn(f"twice-{n}", 1001, "10:00", 0, 30) for n in range(2)]
    txns += [txn("no-order", None, "10:00", 0, 30), txn("no-time", 1002, None, 0, 30)]
    scores_df = learned.unusual_order_scores(
        spark, write_tables(tmp_path, payment_transactions=txns)
    )
    ranked = sorted(scores_df.collect(), key=lambda row: -row.score)
    assert len(ranked) == 302
    assert [row.order_id for row in ranked[:2]] == [1000, 1001]
    assert "paid_again=1+" in ranked[1].reasons


def test_analyst_flagged_orders_have_higher_anomaly_scores(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    reviews = (
        pd.read_parquet(f"{data_dir}/order_reviews.parquet")
        .dropna()
        .sort_values("review_id")
    )
    latest = reviews.drop_duplicates("order_id", keep="last")
    scored = latest.merge(
        learned.unusual_order_scores(spark, data_dir).toPandas(), on="order_id"
    )
    assert area_under_curve(scored.finding != "normal", scored.score) > 0.7
