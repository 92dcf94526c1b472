"""Test the daily report, deep dive and stage classification against hand-calculated results."""

import datetime as dt
import json

import pytest

from tests.build import AS_OF, parse_timestamp, response, txn, write_tables
from tests.compare import assert_same_rows, fetch_sql_rows
from tillwatch.analysis.lost_orders import red_day_causes
from tillwatch.operators import enrich, periods, staging
from tillwatch.operators.daily_report import (
    daily_funnel_report,
    replay_reports,
    reported_funnels,
)
from tillwatch.operators.deep_dive import try_deep_dive, try_order_diagnosis
from tillwatch.plans import funnels, learned, steps, upkeep
from tillwatch.plans.reports import alert_backtest, saved_report_bulletins
from tillwatch.sources.tables import read_payments, read_shop

PERIOD_LABELS = [
    "P4. Yesterday",
    "P3. Last 7d",
    "P2. MTD (excl yesterday)",
    "P1. Previous month",
]


@pytest.fixture(scope="module")
def one_day(tmp_path_factory):
    """Write twelve orders dated yesterday that together cover every rule. Messages are synthetic."""
    return write_tables(
        tmp_path_factory.mktemp("one-day"),
        payment_transactions=[
            txn("t01", 1, "10:00", 7, 50, "Visa", False),
            txn("t02", 1, "10:01", 0, 5, "Visa", True),
            txn("t03", 2, "10:00", 7, 50, "Visa", False),
            txn("t04", 2, "10:01", 7, 20, "Visa", True),
            txn("t05", 2, "10:02", 0, 5, "Visa", False),
            txn("t06", 3, "10:00", 7, 50, "ApplePay", True),
            txn("t07", 3, "10:01", 0, 5, "ApplePay", False),
            txn("t08", 4, "10:00", 7, 50, "PayPal", False),
            txn("t09", 4, "10:01", 7, 20, "PayPal", True),
            txn("t10", 4, "10:02", 0, 5, "PayPal", False),
            txn("t11", 4, "12:00", 0, 40, "PayPal", True),
            txn("t12", 5, "10:00", 7, 50, "Visa", False),
            txn("t13", 6, "10:00", 0, 30, "Visa", False),
            txn("t14", 6, "10:20:59", 0, 30, "PayPal", True),
            txn("t15", 7, "10:00", 0, 30, "Visa", True),
            txn("t16", 7, "10:05", 0, 45, "ApplePay", False),
            txn("t17", 8, "10:00", 0, 30, "Visa", False),
            txn("t18", 9, "10:00", 0, 25, "Visa", True),
            txn("t19", 10, "10:00", 0, 25, "ApplePay", False),
            txn("t20", 11, "10:00", 0, 25, "Visa", False),
            txn("t21", 12, "10:00", 7, 0, "ApplePay", True),
        ],
        gateway_report=[
            response("t01", "True", order_type="TRY"),
            response("t02", "True", order_type="TRY"),
            response("t03", "False", "Declined", order_type="TRY"),
            response("t04", "True", None, "AUTH_MODIFIED", "TRY"),
            response("t05", "False", "Suspected FRAUD", order_type="TRY"),
            response("t06", "True", order_type="TRY"),
            response("t07", "False", "Suspected FRAUD", order_type="TRY"),
            response("t12", "False", "Declined", order_type="TRY"),
            response("t13", "False", "Declined", order_type="BUY"),
            response("t15", "True", order_type="BUY"),
            response("t16", "False", "Declined", order_type="BUY"),
            response("t17", "False", "Suspected FRAUD", order_type="BUY"),
            response("t19", "False", "Declined", order_type="SUB"),
        ],
        shop_orders=[
            {"order_id": o, "site_part": part}
            for o, part in [(9, 10), (10, 1), (11, 12)]
        ],
        recurring_orders=[
            {"order_id": o, "attempts": n}
            for o, n in [(9, 1), (9, 1), (10, 1), (11, 2)]
        ],
    )


@pytest.fixture(scope="module")
def edge_cases(spark, tmp_path_factory):
    """Build one order per edge case, with transaction IDs that describe the case."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("edges"),
        payment_transactions=[
            txn("late-evening", 1, "04-11 22:30", 7, 50),
            txn("winter-time", 2, "03-28 21:30", 7, 50),
            txn("summer-time", 3, "03-29 21:30", 7, 50),
            txn("old-auth", 4, "02-20 10:00", 7, 50),
            txn("recent-shipping", 4, "10:00", 0, 5),
            txn("auth-fails", 5, "10:00", 7, 50, "Visa", False),
            txn("auth-passes-today", 5, "04-13 08:00", 7, 50),
            txn("fails-before-bounds", 6, "02-29 10:00", 0, 30, "Visa", False),
            txn("paid-in-bounds", 6, "03-01 10:00", 0, 30),
            txn("charge-fails", 7, "10:00", 0, 30, "Visa", False),
            txn("charge-paid-today", 7, "04-13 08:00", 0, 30),
            txn("unknown-outcome", 8, "10:00", 7, 50, "PayPal", None),
            txn("lower-after-unknown", 8, "10:01", 7, 20, "PayPal"),
            txn("tie-b", 9, "10:00", 7, 20, "PayPal"),
            txn("tie-a", 9, "10:00", 7, 50, "Visa", False),
            txn("paypal-first", 10, "10:00:30", 0, 30, "PayPal", False),
            txn("paypal-20m59s", 10, "10:21:29", 0, 30, "PayPal", False),
            txn("paypal-21m", 10, "10:21:30", 0, 30, "PayPal"),
            txn("paid-30", 11, "10:00", 0, 30),
            txn("same-30", 11, "10:01", 0, 30),
            txn("answered-twice", 11, "10:02", 0, 45),
            *(
                txn(f"auth-{order}", order, "10:00", 7, 50, "PayPal")
                for order in (12, 13, 14)
            ),
            txn("under-limit", 12, "10:01", 0, "9.99", "PayPal"),
            txn("at-limit", 13, "10:01", 0, "10.00", "PayPal"),
            txn("over-limit", 14, "10:01", 0, "10.01", "PayPal"),
        ],
        gateway_report=[
            response("answered-twice", "True"),
            response("answered-twice", "Pending"),
        ],
    )
    return read_shop(spark, data_dir)


def test_daily_report(spark, one_day):
    rows = periods.sort_periods(
        daily_funnel_report(read_shop(spark, one_day), AS_OF)
    ).collect()
    assert [row.Period for row in rows] == PERIOD_LABELS
    assert rows[0][1:6] == (5, 80.0, 66.67, 100.0, 100.0)
    assert rows[0][6:11] == (3, 33.33, 100.0, 0.0, 0.0)
    assert rows[0][11:16] == (3, 66.67, 50.0, None, 50.0)
    assert rows[0][16:] == (2, 50.0, 100.0, 0.0, None)
    assert {value for row in rows[1:] for value in row[1:]} == {None}


def test_deep_dive(spark, one_day):
    rows = try_deep_dive(*read_payments(spark, one_day), AS_OF).collect()
    assert [row.Period for row in rows] == [
        PERIOD_LABELS[0],
        "P3. 7d ended before yesterday",
        *PERIOD_LABELS[2:],
    ]
    assert rows[0][1:] == (4, 50.0, 75.0, 2, 50.0, 50.0, 0.0, 1, 100.0, 1, 100.0)
    assert {value for row in rows[1:] for value in row[1:]} == {None}


def test_try_stages_and_dates(edge_cases):
    rows = {
        r.txn_id: r
        for r in staging.try_transactions(edge_cases.log, edge_cases.gateway).collect()
    }
    assert rows["late-evening"].first_date == dt.date(2024, 4, 11)
    assert rows["late-evening"].first_local_date == dt.date(2024, 4, 12)
    assert rows["winter-time"].first_local_date == dt.date(2024, 3, 28)
    assert rows["summer-time"].first_local_date == dt.date(2024, 3, 30)
    assert rows["lower-after-unknown"].stage == "AUTH_ORIGINAL"
    assert rows["tie-b"].stage == "AUTH_MODIFIED"
    assert "paid-30" not in rows


def test_add_on_charges(edge_cases):
    rows = staging.purchase_transactions(*edge_cases[:3]).collect()
    add_ons = sorted(row.txn_id for row in rows if row.stage == "CAPTURE_POST_PURCHASE")
    assert add_ons == ["answered-twice", "answered-twice", "paypal-21m"]


def test_paypal_receipt_at_exact_limit_is_not_a_shipping_attempt(edge_cases):
    diagnosis_df = try_order_diagnosis(edge_cases.log, edge_cases.gateway)
    shipping_attempted = {
        row.order_id: row.pp_ship_attempt for row in diagnosis_df.collect()
    }
    assert [shipping_attempted[order] for order in (12, 13, 14, 1)] == [
        True,
        False,
        True,
        None,
    ]


def test_try_funnels_use_full_history_and_purchases_use_reporting_period(edge_cases):
    rows = {
        (r.funnel, r.order_id): r for r in reported_funnels(edge_cases, AS_OF).collect()
    }
    assert ("TryShip", 4) not in rows
    assert rows["TryAuth", 5].success
    assert (rows["Buy", 6].first_date, rows["Buy", 6].success) == (
        dt.date(2024, 3, 1),
        True,
    )
    assert not rows["Buy", 7].success
    assert (rows["TryAuth", 9].PP_attempted, rows["TryAuth", 9].PP_success) == (
        False,
        True,
    )


@pytest.mark.parametrize(
    ("as_of", "spans"),
    [
        ("04-13", ["03-01 03-31", "04-01 04-11", "04-05 04-11", "04-12 04-12"]),
        ("04-02", ["03-01 03-31", "04-01 03-31", "03-25 03-31", "04-01 04-01"]),
        ("04-01", ["02-01 02-29", "03-01 03-30", "03-24 03-30", "03-31 03-31"]),
        ("01-03", ["12-01 12-31", "01-01 01-01", "12-26 01-01", "01-02 01-02"]),
    ],
)
def test_reporting_period_boundaries(spark, as_of, spans):
    today = parse_timestamp(f"{as_of} 00:00").date()
    rows = periods.periods_as_of(spark, today).orderBy("sort_order").collect()
    assert [f"{row.d_start:%m-%d} {row.d_end:%m-%d}" for row in rows] == spans
    assert periods.period_bounds(today) == (rows[0].d_start, rows[3].d_end)


def test_replay_matches_point_in_time_report(spark, odd_dir):
    shop = read_shop(spark, odd_dir)
    history = replay_reports(shop).collect()
    for as_of in (dt.date(2024, 3, 2), dt.date(2024, 4, 12)):
        snapshot = shop._replace(log=enrich.filter_before_date(shop.log, as_of))
        replayed = [
            row[1:] for row in history if row.report_date == periods.report_date(as_of)
        ]
        assert_same_rows(replayed, daily_funnel_report(snapshot, as_of).collect())


def test_bulletin_formatting(spark, tmp_path):
    rows = [
        {"Period": label, "Sub_Overall": 80, "Sub_CC": 80, "Sub_AP": 80}
        for label in PERIOD_LABELS
    ]
    rows[0] |= {"Sub_Total": 1234, "Sub_Overall": 78.5, "Sub_CC": 70.25}
    run = {
        "storefront_id": 1,
        "report_date": dt.date(2024, 4, 12),
        "saved_at": parse_timestamp("06:00"),
    }
    runs = [
        run | {"run_id": size, "payload": json.dumps(rows[:size])} for size in (3, 4)
    ]
    (bulletin,) = saved_report_bulletins(
        spark, write_tables(tmp_path, saved_reports=runs)
    ).collect()
    legend, *tables = bulletin.text.split("\n\n")
    assert bulletin.title == "Payment Success Rates - 2024-04-12"
    assert legend == "Against the last 7 days: ! down 1pp or more, !! down 3pp or more"
    assert [table.splitlines()[0] for table in tables[:3]] == [
        "TRY Auth",
        "TRY Shipping",
        "BUY",
    ]
    assert tables[3].splitlines() == [
        "SUB - 1,234 attempts yesterday  (first attempt only)",
        "Period      Overall     CC          Apple Pay   PayPal      Overall vs 7d",
        "Yesterday   78.5% !     70.2% !!    80.0%       -           -1.5pp ! falling",
        "Last 7d     80.0%       80.0%       80.0%       -",
        "MTD         80.0%       80.0%       80.0%       -",
        "Prev month  80.0%       80.0%       80.0%       -",
    ]


def test_dunning_retry_has_outcome_but_is_excluded_from_report(spark, one_day):
    columns = ("order_id", "pmt_method", "attempted", "success")
    first_attempts = [(9, "Credit Card", True, True), (10, "Apple Pay", True, False)]
    retry = (11, "Credit Card", True, False)

    outcomes_df = steps.purchase_outcomes(spark, one_day).filter("funnel = 'Sub'")
    assert_same_rows(outcomes_df.select(*columns).collect(), [*first_attempts, retry])
    assert_same_rows(
        steps.keep_first_attempts(spark, one_day).select(*columns).collect(),
        first_attempts,
    )
    excluded_df = funnels.buy_sub_order_outcomes(spark, one_day).filter("NOT in_report")
    assert excluded_df.select("order_type", *columns).collect() == [("SUB", *retry)]


def test_modified_auth_without_original_counts_as_success_but_not_attempt(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        payment_transactions=[
            txn("a", 1, "10:00", 7, 20),
            txn("b", 2, "10:00", 7, 50, "", False),
        ],
        gateway_report=[response("a", "True", sub_type="AUTH_MODIFIED")],
    )
    outcomes_df = steps.collapse_methods(spark, data_dir).select(
        "order_id", "attempted", "success"
    )
    assert_same_rows(outcomes_df.collect(), [(1, False, True), (2, True, False)])
    yesterday_df = steps.try_auth_rates(spark, data_dir).dropna(subset="Total")
    assert yesterday_df.select("Total", "Overall", "CC").collect() == [(1, 0.0, 100.0)]


@pytest.mark.parametrize(
    ("view", "condition", "transactions"),
    [
        (steps.resolve_success, "succeeded != is_successful", [1]),
        (steps.classify_try_stage, "sub_type = 'CAPTURE_SHIPPING'", [2, 5, 7, 10]),
        (steps.classify_payment_method, "pmt_method = 'Apple Pay'", [6, 7, 16, 19, 21]),
        (steps.classify_provider, "is_paypal", [8, 9, 10, 11, 14]),
        (steps.join_subscription_mark, "mark = 'SUB'", [18, 20]),
        (steps.resolve_order_type, "order_type = 'SUB'", [18, 19, 20]),
        (steps.keep_buy_and_sub, "true", [10, 11, *range(13, 21)]),
        (steps.keep_try_orders, "true", [*range(1, 13)]),
        (steps.prior_failed_auth, "prior_failed_auth", [4, 5, 9, 10, 11]),
        (steps.first_auth_amount, "amount = first_auth_amount", [1, 3, 6, 8, 12]),
        (steps.detect_modified_auth, "sub_type != sub_type_final", [9]),
        (steps.flag_paypal_followup, "is_followup", [11]),
        (steps.prior_max_paid, "prior_max_paid = 30", [16]),
        (
            steps.minutes_since_first,
            "minutes_since_first IN (5, 20, 118)",
            [11, 14, 16],
        ),
        (
            steps.detect_post_purchase,
            "capture_type = 'CAPTURE_POST_PURCHASE'",
            [11, 16],
        ),
    ],
)
def test_step_identifies_expected_transactions(
    spark, one_day, view, condition, transactions
):
    matches = view(spark, one_day).filter(condition).collect()
    assert sorted(row.txn_id for row in matches) == [
        f"t{number:02d}" for number in transactions
    ]


def test_red_day_drop_is_attributed_to_last_attempt_of_each_lost_order(spark, tmp_path):
    txns = [
        *(txn(f"paid-{order}", order, "04-10 10:00", 0, 30) for order in (1, 2, 3)),
        txn("issuer-before", 4, "04-10 10:00", 0, 30, "Visa", False),
        txn("paid", 5, "10:00", 0, 30),
        txn("processor-first", 6, "10:00", 0, 30, "Visa", False),
        txn("issuer-last", 6, "10:05", 0, 30, "Visa", False),
        txn("processor-refund", 6, "10:10", 1, 30, "Visa", False),
        txn("issuer-tie", None, "10:00", 0, 30, "Visa", False),
        txn("processor-tie", None, "10:00", 0, 30, "Visa", False),
        txn("unscored", 8, "10:00", 0, 30, "PayPal", False),
        txn("processor-add-on", 8, "11:00", 0, 30, "PayPal", False),
    ]
    shop = read_shop(spark, write_tables(tmp_path, payment_transactions=txns))
    causes = ["issuer", "fraud_rule", "processor"]
    scored = [
        (row["token"], c) for row in txns for c in causes if row["token"].startswith(c)
    ]
    predictions_df = spark.createDataFrame(
        scored, "token string, predicted_cause string"
    )
    assert_same_rows(
        red_day_causes(shop, predictions_df, causes).collect(),
        [
            (dt.date(2024, 4, 12), "Buy", cause, 4, lost, 4, baseline_lost, effect_pp)
            for cause, lost, baseline_lost, effect_pp in [
                ("issuer", 1, 1, 0.0),
                ("fraud_rule", 0, 0, 0.0),
                ("processor", 1, 0, -25.0),
                ("unknown", 1, 0, -25.0),
            ]
        ],
    )


def test_red_day_cause_effects_sum_to_rate_drop(spark, odd_dir):
    statuses = fetch_sql_rows(odd_dir, "daily_traffic_lights")
    red_days = [
        row for row in statuses if (row["metric"], row["status"]) == ("Overall", "red")
    ]
    causes = learned.red_day_causes(spark, odd_dir).collect()
    assert red_days and len(causes) == 4 * len(red_days)
    for day in red_days:
        day_causes = [
            row for row in causes if row[:2] == (day["first_date"], day["funnel"])
        ]
        assert sorted(row.cause for row in day_causes) == [
            "fraud_rule",
            "issuer",
            "processor",
            "unknown",
        ]
        assert sum(row.effect_pp for row in day_causes) == pytest.approx(
            day["delta_pp"], abs=0.0101
        )
        lost = sum(row.lost_orders for row in day_causes)
        assert 100 - 100 * lost / day["attempts"] == pytest.approx(
            day["rate"], abs=0.0051
        )


def test_gateway_and_report_payment_method_mappings(spark):
    expected = [
        (None, "Credit Card", "Credit Card"),
        ("aPPlePAY_web", "ApplePay", "Apple Pay"),
        ("Apple Pay", "Credit Card", "Credit Card"),
        ("PayPalExpress", "Credit Card", "PayPal"),
        ("paypal via ApplePay", "ApplePay", "PayPal"),
    ]
    df = spark.createDataFrame([row[:1] for row in expected], "ec_type string")
    method_cols = [enrich.gateway_method(), enrich.method_name(enrich.method_number())]
    assert df.select("ec_type", *method_cols).collect() == expected


def test_backtest_classifies_confirmed_false_and_missed_alerts(spark, tmp_path):
    txns = [
        txn("paid-before", 1, "04-05 10:00", 7, 50),
        txn("declined", 2, "04-06 10:00", 7, 50, "Visa", False),
        txn("retried-next-day", 2, "04-07 10:00", 7, 50),
        txn("lost", 3, "04-08 10:00", 7, 50, "Visa", False),
        txn("paid", 4, "04-09 10:00", 7, 50),
        # Both orders fail, but only the earlier one is recovered, which raises the baseline.
        txn("rescued", 5, "04-05 10:00", 0, 30, "Visa", False),
        txn("never-paid", 6, "04-06 10:00", 0, 30, "Visa", False),
        txn("rescue", 5, "04-09 10:00", 0, 30),
    ]
    rows = alert_backtest(
        spark, write_tables(tmp_path, payment_transactions=txns)
    ).collect()
    graded = [
        row for row in rows if row.metric == "Overall" and row.verdict != "ungraded"
    ]
    assert len(rows) == 5 * 16
    assert_same_rows(
        [(row.report_date.day, row.funnel, *row[3:]) for row in graded],
        [
            (6, "TryAuth", 0.0, 100.0, "red", 100.0, 100.0, "green", "false_alarm"),
            (8, "TryAuth", 0.0, 100.0, "red", 0.0, 100.0, "red", "confirmed"),
            (9, "TryAuth", 100.0, 66.67, "green", 100.0, 66.67, "green", "quiet"),
            (6, "Buy", 0.0, 0.0, "green", 0.0, 100.0, "red", "missed"),
        ],
    )


def test_fallback_audit_infers_without_gateway_labels_and_counts_once_per_label(
    spark, tmp_path
):
    txns = [
        txn("unlabelled", 1, "10:00", 7, 50, "Visa", False),
        txn("lowered", 1, "10:01", 7, 40, "PayPal"),
        txn("overruled", 2, "10:00", 0, 30),
        txn("larger", 2, "10:05", 0, 60),
    ]
    responses = [
        *[response("lowered", "True", sub_type="AUTH_MODIFIED")] * 3,
        response("lowered", "True", sub_type=""),
        response("lowered", "True", sub_type="auth_modified"),
        response("overruled", "False", order_type="SUB"),
        response("larger", "True", sub_type="CAPTURE_FULL", order_type="SUB"),
    ]
    data_dir = write_tables(
        tmp_path, payment_transactions=txns, gateway_report=responses
    )
    labels = ("AUTH_MODIFIED", "", "auth_modified")
    assert_same_rows(
        upkeep.fallback_rule_audit(spark, data_dir).collect(),
        [
            *(
                ("try_stage", "PayPal", "AUTH_MODIFIED", label, 1, 33.33)
                for label in labels
            ),
            (
                "purchase_stage",
                "Credit Card",
                "CAPTURE_POST_PURCHASE",
                "CAPTURE_FULL",
                1,
                100.0,
            ),
            ("order_type", "Credit Card", "BUY", "SUB", 2, 100.0),
        ],
    )
