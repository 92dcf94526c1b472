"""Views of each step from the input tables to the scorecard, for tracing a metric to its source.

The views run the report operators over the full history and expose each step's output.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, isnotnull, lit, to_date

from tillwatch import rules
from tillwatch.functions.columns import alias_columns, explode_rows
from tillwatch.functions.rates import classify_status, classify_trend
from tillwatch.functions.times import to_business_time
from tillwatch.operators import (
    attempts,
    counts,
    daily_report,
    deep_dive,
    enrich,
    orders,
    outcomes,
    periods,
    saved_reports,
    staging,
)
from tillwatch.operators import scorecard as grading
from tillwatch.plans import reports
from tillwatch.plans.dates import AS_OF
from tillwatch.sources import schemas, tables

# Inputs


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction log columns used by the reports."""
    return tables.scan_transactions(spark, data_dir)


def scan_gateway_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gateway response columns used by the reports."""
    return tables.scan_gateway_report(spark, data_dir)


def scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders and their site parts."""
    return tables.scan_orders(spark, data_dir)


def scan_recurring_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the billing attempt counts of subscription orders."""
    return tables.scan_recurring_orders(spark, data_dir)


def try_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return auths and receipts with a positive amount."""
    return enrich.try_candidates(scan_transactions(spark, data_dir))


def purchase_candidates(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return receipts with a positive amount within the report's date range."""
    log = scan_transactions(spark, data_dir)
    return enrich.purchase_candidates(log, periods.period_bounds(as_of))


def closed_days(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return transactions dated before ``as_of``."""
    return enrich.filter_before_date(scan_transactions(spark, data_dir), as_of)


def subscription_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose site part identifies them as subscriptions."""
    return orders.subscription_orders(scan_orders(spark, data_dir))


def first_attempt_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription orders with a recorded first billing attempt."""
    return orders.first_attempt_orders(scan_recurring_orders(spark, data_dir))


# Classification


def _expand_per_response(
    rows: DataFrame, gateway: DataFrame, *shown: Column | str
) -> DataFrame:
    return enrich.restore_duplicates(
        rows.select("txn_id", "order_id", *shown, "copies"), gateway
    )


def _classify_per_response(
    log: DataFrame, data_dir: str, *shown: Column | str
) -> DataFrame:
    gateway = scan_gateway_report(log.sparkSession, data_dir)
    return _expand_per_response(enrich.classify_verbatim(log, gateway), gateway, *shown)


def join_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the verdict and labels of every matching gateway response."""
    output_cols = ("token", "verdict", "gateway_sub_type", "gateway_order_type")
    return _classify_per_response(
        scan_transactions(spark, data_dir), data_dir, *output_cols
    )


def resolve_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's success flag, the gateway's verdict and the resolved outcome."""
    output_cols = ("is_successful", "verdict", "succeeded")
    return _classify_per_response(
        scan_transactions(spark, data_dir), data_dir, *output_cols
    )


def flag_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag gateway responses whose message mentions fraud."""
    fraud_flag = enrich.mentions_fraud().alias("fraud_flag")
    return scan_gateway_report(spark, data_dir).select(
        "token", "gateway_succeeded", fraud_flag
    )


def classify_try_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each auth and receipt by TRY stage, ignoring order history."""
    stage_col = staging.labelled_try_stage().alias("sub_type")
    return _classify_per_response(try_candidates(spark, data_dir), data_dir, stage_col)


def classify_purchase_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each receipt by purchase stage, ignoring order history."""
    receipts = enrich.purchase_candidates(scan_transactions(spark, data_dir))
    return _classify_per_response(
        receipts, data_dir, staging.labelled_purchase_stage().alias("sub_type")
    )


def classify_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each transaction's payment method from the free-text ``ec_type`` column."""
    method = enrich.method_name(enrich.method_number()).alias("pmt_method")
    return scan_transactions(spark, data_dir).select("txn_id", "ec_type", method)


def classify_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transaction's provider as PayPal or the gateway."""
    provider_cols = {"provider": enrich.provider(), "is_paypal": enrich.is_paypal()}
    return classify_payment_method(spark, data_dir).withColumns(provider_cols)


def classify_gateway_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify transactions into the two gateway methods. Only card rates exclude fraud blocks."""
    method = enrich.gateway_method().alias("gateway_method")
    return scan_transactions(spark, data_dir).select("txn_id", "ec_type", method)


def _load_receipts_with_order_type(
    spark: SparkSession, data_dir: str, wanted: Column, *shown: str
) -> DataFrame:
    log, gateway = tables.read_payments(spark, data_dir)
    receipts = enrich.purchase_candidates(log)
    window = staging.build_order_window(receipts)
    classified_df = enrich.classify_verbatim(
        receipts, gateway, window.hot_join_keys
    ).filter(wanted)
    joined_df = staging.join_subscription_mark(
        classified_df, window, scan_orders(spark, data_dir)
    )
    resolved_df = orders.resolve_order_type(joined_df)
    return _expand_per_response(
        resolved_df, gateway, "gateway_order_type", "mark", *shown
    )


def join_subscription_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each receipt to its gateway order type and its order's subscription marker."""
    return _load_receipts_with_order_type(spark, data_dir, lit(True))


def resolve_order_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the order type of each receipt."""
    return _load_receipts_with_order_type(spark, data_dir, lit(True), "order_type")


def keep_buy_and_sub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the receipts that feed the BUY and SUB funnels."""
    return _load_receipts_with_order_type(
        spark, data_dir, staging.is_purchase(), "order_type"
    )


# Order histories


def _load_try_history(
    spark: SparkSession, data_dir: str, *shown: Column | str
) -> DataFrame:
    log = try_candidates(spark, data_dir)
    gateway = scan_gateway_report(spark, data_dir)
    staged_df = staging.stage_try_rows(
        enrich.classify_verbatim(log, gateway), staging.build_order_window(log)
    )
    return _expand_per_response(staged_df, gateway, *shown)


def _load_purchase_history(
    spark: SparkSession, data_dir: str, *shown: Column | str
) -> DataFrame:
    log, gateway = tables.read_payments(spark, data_dir)
    receipts = enrich.purchase_candidates(log)
    classified_df = enrich.classify_verbatim(receipts, gateway)
    window = staging.build_order_window(receipts)
    staged_df = staging.stage_purchases(
        classified_df, window, scan_orders(spark, data_dir)
    )
    return _expand_per_response(staged_df, gateway, *shown)


def keep_try_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to transactions from orders that have an auth."""
    return _load_try_history(spark, data_dir, "txn_type")


def order_first_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TRY transaction with the UTC order date used by the daily report."""
    return _load_try_history(spark, data_dir, "txn_time", "first_date")


def order_first_local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TRY transaction with the order's business date used by the deep dive."""
    return _load_try_history(spark, data_dir, "txn_time", "first_local_date")


def prior_failed_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag TRY transactions preceded by a failed auth."""
    return _load_try_history(spark, data_dir, "prior_failed_auth").fillna(False)


def first_auth_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TRY transaction's amount and its order's first auth amount."""
    return _load_try_history(spark, data_dir, "amount", "first_auth_amount")


def detect_modified_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TRY stages before and after detecting PayPal retries at a lower amount."""
    stage_cols = alias_columns(
        sub_type=staging.labelled_try_stage(), sub_type_final=col("stage")
    )
    return _load_try_history(spark, data_dir, *stage_cols)


def flag_paypal_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag TRY transactions that are their order's PayPal follow-up capture."""
    return _load_try_history(spark, data_dir, "is_followup")


def prior_max_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's amount and the largest prior payment on its order."""
    return _load_purchase_history(spark, data_dir, "amount", "prior_max_paid")


def minutes_since_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole minutes between each purchase and its order's first purchase."""
    elapsed = staging.minutes_since_first_purchase().alias("minutes_since_first")
    return _load_purchase_history(spark, data_dir, elapsed)


def detect_post_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase stages before and after detecting add-on charges."""
    stage_cols = alias_columns(
        sub_type=staging.labelled_purchase_stage(), capture_type=col("stage")
    )
    return _load_purchase_history(spark, data_dir, *stage_cols)


# Order outcomes


def _load_try_outcomes(
    spark: SparkSession, data_dir: str, funnel: rules.Funnel
) -> DataFrame:
    outcomes_df = outcomes.explode_by_method(
        outcomes.try_funnels(*tables.read_payments(spark, data_dir))
    )
    return outcomes_df.filter(col("funnel") == funnel.code)


def _load_diagnosis_flags(spark: SparkSession, data_dir: str, *flags: str) -> DataFrame:
    diagnosis_df = deep_dive.try_order_diagnosis(*tables.read_payments(spark, data_dir))
    return diagnosis_df.select("order_id", "first_local_date", *flags).dropna(
        subset=flags
    )


def auth_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each TRY order attempted an original auth and passed any auth, by method."""
    return _load_try_outcomes(spark, data_dir, rules.TRY_AUTH_FUNNEL)


def shipping_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each TRY order attempted and paid its shipping charge, by method."""
    return _load_try_outcomes(spark, data_dir, rules.TRY_SHIP_FUNNEL)


def purchase_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each BUY and SUB order attempted and paid its main charge, by method."""
    return outcomes.purchase_outcomes(tables.read_shop(spark, data_dir)).drop(
        "in_report"
    )


def keep_first_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter subscription outcomes to orders with a first billing attempt."""
    funnels = outcomes.all_order_funnels(
        tables.read_shop(spark, data_dir), [rules.SUB_FUNNEL]
    )
    return outcomes.explode_by_method(outcomes.keep_first_attempts(funnels))


def collapse_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and funnel, aggregated across payment methods."""
    funnels = outcomes.order_funnels(tables.read_shop(spark, data_dir))
    return funnels.select("funnel", "order_id", "first_date", "attempted", "success")


def gateway_auth_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gateway outcomes of each TRY order's original and modified auths."""
    return _load_diagnosis_flags(
        spark, data_dir, "ao_attempt", "ao_success", "am_success"
    )


def gateway_shipping_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gateway outcome of each TRY order's shipping charge."""
    return _load_diagnosis_flags(
        spark, data_dir, "ship_attempt", "ship_success", "ship_fraud"
    )


# Calendar


def report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows loaded per business day, with the report date of that day's morning run."""
    log = tables.read_table(spark, data_dir, schemas.TRANSACTIONS)
    load_date = to_date(to_business_time(col("loaded_at")))
    by_date = log.groupBy(
        *alias_columns(as_of=load_date, report_date=periods.report_date(load_date))
    )
    return by_date.agg(count("*").alias("arrivals"))


def comparison_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four comparison periods for each date in the log."""
    return periods.comparison_periods(
        periods.logged_dates(scan_transactions(spark, data_dir))
    )


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase date range covered by the report for each date in the log."""
    first_day, last_day = periods.period_bounds(as_of=date_add("report_date", 1))
    dates = periods.logged_dates(scan_transactions(spark, data_dir))
    return dates.select(
        "report_date", *alias_columns(first_day=first_day, last_day=last_day)
    )


def tag_periods(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Tag order outcomes with the report periods they fall in."""
    funnels = daily_report.reported_funnels(tables.read_shop(spark, data_dir), as_of)
    calendar = periods.periods_as_of(spark, as_of)
    tagged_df = periods.tag_periods(
        outcomes.explode_by_method(funnels), calendar
    ).filter(isnotnull("funnel"))
    return tagged_df.select("period", *outcomes.OUTCOME_KEY, "attempted", "success")


def _count_auths_by_period(log: DataFrame, calendar: DataFrame) -> DataFrame:
    daily_counts = periods.logged_dates(log.filter(enrich.is_auth())).toDF(
        "txn_date", "auths"
    )
    tagged_df = periods.tag_periods(daily_counts, calendar, "txn_date")
    return periods.aggregate_by_period(tagged_df, F.sum("auths").alias("auths"))


def join_period_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count auths per period for each date in the log. Empty periods have a null count."""
    return _count_auths_by_period(
        try_candidates(spark, data_dir), comparison_periods(spark, data_dir)
    )


def sort_periods(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return auth counts for one report's four periods, in display order."""
    calendar = periods.periods_as_of(spark, as_of)
    auth_counts = _count_auths_by_period(try_candidates(spark, data_dir), calendar)
    return periods.sort_periods(auth_counts.select("period", "auths"))


# Rates


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily attempt-level success rate, before deduplicating by order."""
    attempts_df = attempts.payment_attempts(*tables.read_payments(spark, data_dir))
    by_date_and_type = attempts_df.groupBy(
        to_date("txn_time").alias("txn_date"), "txn_type"
    )
    return counts.with_rate(by_date_and_type.agg(*attempts.attempt_counts()))


def _build_daily_report(
    spark: SparkSession, data_dir: str, as_of: dt.date
) -> DataFrame:
    return daily_report.daily_funnel_report(tables.read_shop(spark, data_dir), as_of)


def _measure_columns(funnel: rules.Funnel) -> list[Column]:
    return [
        col(f"{funnel.code}_{name}").alias(name) for name in ("Total", *rules.METRICS)
    ]


def _unpivot_by_funnel(report: DataFrame, *shown: str) -> DataFrame:
    exploded_funnels = explode_rows(
        [lit(f.code).alias("funnel"), *_measure_columns(f)] for f in rules.FUNNELS
    )
    unpivoted_df = report.select("Period", exploded_funnels).dropna(subset="Total")
    return unpivoted_df.select("Period", "funnel", *shown)


def rates_by_method(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the success rates of the three payment methods per funnel and period."""
    return _unpivot_by_funnel(
        _build_daily_report(spark, data_dir, as_of), *rules.METHOD_BY_METRIC
    )


def overall_rate(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the attempted order count and overall success rate per funnel and period."""
    return _unpivot_by_funnel(
        _build_daily_report(spark, data_dir, as_of), "Total", rules.OVERALL
    )


def _compute_funnel_rates(
    spark: SparkSession, data_dir: str, as_of: dt.date, funnel: rules.Funnel
) -> DataFrame:
    report = daily_report.daily_funnel_report(
        tables.read_shop(spark, data_dir), as_of, [funnel]
    )
    return report.select("Period", *_measure_columns(funnel))


def try_auth_rates(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Compute the TRY Auth section of the daily report."""
    return _compute_funnel_rates(spark, data_dir, as_of, rules.TRY_AUTH_FUNNEL)


def try_shipping_rates(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Compute the TRY Shipping section of the daily report."""
    return _compute_funnel_rates(spark, data_dir, as_of, rules.TRY_SHIP_FUNNEL)


def buy_rates(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Compute the BUY section of the daily report."""
    return _compute_funnel_rates(spark, data_dir, as_of, rules.BUY_FUNNEL)


def sub_rates(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Compute the SUB section of the daily report."""
    return _compute_funnel_rates(spark, data_dir, as_of, rules.SUB_FUNNEL)


def _compute_deep_dive_counts(
    spark: SparkSession, data_dir: str, as_of: dt.date, *shown: str
) -> DataFrame:
    totals = deep_dive.reported_counts(*tables.read_payments(spark, data_dir), as_of)
    return totals.select("period", *shown)


def gateway_auth_split(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the order counts used for the deep dive's gateway auth rates."""
    count_cols = ("auth_orders", "passed_original", "passed_either")
    return _compute_deep_dive_counts(spark, data_dir, as_of, *count_cols)


def gateway_shipping_split(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the order counts used for the deep dive's gateway shipping rates."""
    count_cols = ("shipping_orders", "shipped", "fraud_failed", "payment_failed")
    return _compute_deep_dive_counts(spark, data_dir, as_of, *count_cols)


def paypal_auth_counts(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the order counts used for the deep dive's PayPal auth rate."""
    return _compute_deep_dive_counts(
        spark, data_dir, as_of, "pp_auth_orders", "pp_authorized"
    )


def paypal_shipping_counts(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the order counts used for the deep dive's PayPal shipping rate."""
    return _compute_deep_dive_counts(
        spark, data_dir, as_of, "pp_shipping_orders", "pp_shipped"
    )


# Report serialization and grading


def write_report_json(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the daily report after a JSON round trip, with its partition date."""
    report = reports.daily_funnel_report(spark, data_dir, as_of)
    return report.withColumn("report_date", lit(periods.report_date(as_of)))


def read_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the period objects of every saved report as written, including duplicates."""
    parsed_df = saved_reports.parse_report_objects(
        tables.read_table(spark, data_dir, schemas.SAVED_REPORTS)
    )
    return parsed_df.dropna(subset="Period").select(
        "run_id", "position", *schemas.DAILY_REPORT.names
    )


def _load_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_reports.parse_runs(
        tables.read_table(spark, data_dir, schemas.SAVED_REPORTS)
    )


def normalize_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of the JSON object selected for each period of each saved report."""
    return (
        _load_report_runs(spark, data_dir)
        .select("run_id", "period", "position")
        .dropna()
    )


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required periods missing from each parseable saved report."""
    by_run = _load_report_runs(spark, data_dir).filter("readable").groupBy("run_id")
    missing_df = by_run.agg(grading.missing_periods().alias("periods"))
    return missing_df.select("run_id", explode("periods").alias("period"))


def unpivot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the 64 rates of each valid saved report to one row per rate."""
    return grading.unpivot_report(
        saved_reports.valid_reports(_load_report_runs(spark, data_dir)), ["run_id"]
    )


def delta_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yesterday's rates with the seven-day baseline in each valid saved report."""
    return grading.delta_vs_baseline(
        unpivot_report(spark, data_dir), ["run_id", "funnel", "metric"]
    )


def traffic_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a traffic-light status to each rate's delta from the baseline."""
    return delta_vs_baseline(spark, data_dir).withColumn(
        "status", classify_status(col("delta_pp"))
    )


def trend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an early-warning trend flag to each overall rate's delta from the baseline."""
    overall_df = delta_vs_baseline(spark, data_dir).filter(
        col("metric") == rules.OVERALL
    )
    return overall_df.withColumn("trend", classify_trend(col("delta_pp")))


def _build_normalized_report(
    spark: SparkSession, data_dir: str, as_of: dt.date
) -> DataFrame:
    report = _build_daily_report(spark, data_dir, as_of).withColumn(
        "report_date", lit(periods.report_date(as_of))
    )
    return grading.normalize_periods(report, ["report_date"], col("report_date"))


def funnel_headlines(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Preview the funnel headlines for the ``as_of`` run without writing output."""
    return grading.build_funnel_headlines(
        _build_normalized_report(spark, data_dir, as_of), ["report_date"]
    )


def scorecard(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Preview the scorecard for the ``as_of`` run without writing output."""
    return grading.build_scorecard(
        _build_normalized_report(spark, data_dir, as_of), ["report_date"]
    )
