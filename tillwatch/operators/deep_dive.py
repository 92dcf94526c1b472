"""Break down TRY order failures by stage (auth, shipping) and provider (gateway, PayPal)."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when

from tillwatch import rules
from tillwatch.functions.columns import cached_expression, is_true, alias_columns
from tillwatch.functions.rates import RED, success_rate
from tillwatch.functions.times import to_business_time
from tillwatch.operators import enrich, staging
from tillwatch.operators.counts import daily_counts, daily_rates, grade_daily_rates
from tillwatch.operators.enrich import is_auth, is_paypal, is_receipt
from tillwatch.operators.outcomes import (
    contributions,
    counts_as_attempt,
    aggregate_try_funnels,
)
from tillwatch.operators.periods import (
    comparison_periods,
    aggregate_by_period,
    period_bounds,
    periods_as_of,
    sort_periods,
    tag_periods,
)
from tillwatch.operators.recent import RecentPayments, recent_payments
from tillwatch.operators.scorecard import delta_vs_baseline, short_period_name
from tillwatch.sources.scratch import materialize


def try_order_diagnosis(log: DataFrame, gateway: DataFrame) -> DataFrame:
    """Return one row per TRY order with its business date and ten stage outcome flags.

    A flag is null when the order has no rows of the relevant type. Original and reduced PayPal
    auths are treated alike, so no flag depends on row order and a single aggregation is enough.
    """
    return _diagnose_orders(enrich.classify(enrich.try_candidates(log), gateway))


def _diagnose_orders(df: DataFrame) -> DataFrame:
    start_date = to_date(to_business_time(F.min("txn_time")))
    return (
        df.withColumn("stage", staging.labelled_try_stage())
        .groupBy("order_id")
        .agg(
            *alias_columns(has_auth=F.max(is_auth()), first_local_date=start_date),
            *_diagnosis_flags()
        )
        .filter("has_auth")
        .drop("has_auth")
    )


@cached_expression
def _diagnosis_flags() -> list[Column]:
    return alias_columns(
        **_gateway_auth_flags(),
        **_gateway_shipping_flags(),
        **_paypal_auth_flags(),
        **_paypal_shipping_flags()
    )


def _any_among(row_filter: Column, condition: Column) -> Column:
    return F.max(when(row_filter, is_true(condition)))


def _gateway_auth_flags() -> dict[str, Column]:
    is_original = col("stage") == rules.AUTH_ORIGINAL
    is_modified = col("stage") == rules.AUTH_MODIFIED
    row_filter = ~is_paypal() & is_auth() & (is_original | is_modified)
    return {
        "ao_attempt": _any_among(row_filter, is_original),
        "ao_success": _any_among(row_filter, is_original & col("succeeded")),
        "am_success": _any_among(row_filter, is_modified & col("succeeded")),
    }


def _gateway_shipping_flags() -> dict[str, Column]:
    row_filter = ~is_paypal() & (col("stage") == rules.CAPTURE_SHIPPING)
    return {
        "ship_attempt": _any_among(row_filter, counts_as_attempt()),
        "ship_success": _any_among(row_filter, col("succeeded")),
        "ship_fraud": _any_among(row_filter, ~col("succeeded") & col("fraud_flag")),
    }


def _paypal_auth_flags() -> dict[str, Column]:
    row_filter = is_paypal() & is_auth()
    is_auth_stage = col("stage").isin(rules.AUTH_ORIGINAL, rules.AUTH_MODIFIED)
    return {
        "pp_auth_attempt": _any_among(row_filter, is_auth_stage),
        "pp_auth_success": _any_among(row_filter, is_auth_stage & col("succeeded")),
    }


def _paypal_shipping_flags() -> dict[str, Column]:
    """Build PayPal shipping flags. The follow-up capture (latest large receipt) also counts."""
    row_filter = is_paypal() & is_receipt()
    is_shipping = col("stage") == rules.CAPTURE_SHIPPING
    large_receipt_time = when(staging.is_large_receipt(), col("txn_time"))

    def any_shipping_capture(condition: Column) -> Column:
        followup_matches = F.max(
            when(row_filter & condition, large_receipt_time)
        ) == F.max(large_receipt_time)
        return _any_among(row_filter, is_shipping & condition) | is_true(
            followup_matches
        )

    return {
        "pp_ship_attempt": any_shipping_capture(lit(True)),
        "pp_ship_success": any_shipping_capture(col("succeeded")),
    }


def deep_dive_counts(diagnosis: DataFrame, periods: DataFrame) -> DataFrame:
    """Count diagnosed orders per period. A count is null if no order has rows of that type.

    A card order whose shipping captures were all blocked for fraud counts as neither an attempt
    nor a fraud failure. Fraud failures include only unpaid orders with a qualifying attempt.
    """
    shipping_failed = col("ship_attempt") & ~col("ship_success")
    flags = {
        "auth_orders": col("ao_attempt"),
        "passed_original": col("ao_success"),
        "passed_either": col("ao_success") | col("am_success"),
        "shipping_orders": col("ship_attempt"),
        "shipped": col("ship_attempt") & col("ship_success"),
        "fraud_failed": shipping_failed & col("ship_fraud"),
        "payment_failed": shipping_failed & ~col("ship_fraud"),
        "pp_auth_orders": col("pp_auth_attempt"),
        "pp_authorized": col("pp_auth_success"),
        "pp_shipping_orders": col("pp_ship_attempt"),
        "pp_shipped": col("pp_ship_success"),
    }
    daily = diagnosis.groupBy("first_local_date").agg(
        *(F.sum(flag.cast("int")).alias(name) for name, flag in flags.items())
    )
    tagged = tag_periods(daily, periods, "first_local_date")
    return aggregate_by_period(tagged, *(F.sum(name).alias(name) for name in flags))


def lookback_start_date(as_of: dt.date) -> dt.date:
    """Return the first UTC date needed for ``as_of``. Business days start on the prior UTC date."""
    return period_bounds(as_of)[0] - dt.timedelta(days=1)


def reported_counts(log: DataFrame, gateway: DataFrame, as_of: dt.date) -> DataFrame:
    """Compute ``deep_dive_counts`` for ``as_of``, joining only rows in the reporting range."""
    recent = recent_payments(log, gateway, lookback_start_date(as_of))
    return _counts_from_recent(recent, as_of, rules.LAST_WEEK.label)


def _counts_from_recent(
    recent: RecentPayments, as_of: dt.date, week_label: str
) -> DataFrame:
    diagnosis = _diagnose_orders(
        recent.rows.unionByName(recent.old_starts, allowMissingColumns=True)
    )
    return deep_dive_counts(
        diagnosis, periods_as_of(diagnosis.sparkSession, as_of, week_label)
    )


def _deep_dive_report(counts: DataFrame) -> DataFrame:
    def percentage(numerator: str, denominator: str) -> Column:
        return success_rate(col(numerator), col(denominator))

    columns = alias_columns(
        Period=col("period"),
        SPL_Auth_Orders=col("auth_orders"),
        SPL_AO_Rate_Pct=percentage("passed_original", "auth_orders"),
        SPL_Combined_Auth_Rate_Pct=percentage("passed_either", "auth_orders"),
        SPL_Shipping_Orders=col("shipping_orders"),
        SPL_Shipping_Success_Pct=percentage("shipped", "shipping_orders"),
        SPL_Shipping_Fraud_Fail_Pct=percentage("fraud_failed", "shipping_orders"),
        SPL_Shipping_Payment_Fail_Pct=percentage("payment_failed", "shipping_orders"),
        PP_Auth_Orders=col("pp_auth_orders"),
        PP_Auth_Rate_Pct=percentage("pp_authorized", "pp_auth_orders"),
        PP_Shipping_Orders=col("pp_shipping_orders"),
        PP_Shipping_Success_Pct=percentage("pp_shipped", "pp_shipping_orders"),
    )
    return counts.select("report_date", *columns)


def try_deep_dive(
    log: DataFrame, gateway: DataFrame, as_of: dt.date, spans: DataFrame | None = None
) -> DataFrame:
    """Return four period rows, yesterday first, with gateway (``SPL_``) and PayPal (``PP_``) metrics.

    Passing the log's ``order_spans`` avoids scanning rows before the reporting range.
    """
    return build_deep_dive_from_recent(
        recent_payments(log, gateway, lookback_start_date(as_of), spans), as_of
    )


def build_deep_dive_from_recent(recent: RecentPayments, as_of: dt.date) -> DataFrame:
    """Compute ``try_deep_dive`` from payments going back to ``lookback_start_date``."""
    counts = _counts_from_recent(recent, as_of, rules.DEEP_DIVE_WEEK_LABEL)
    return sort_periods(_deep_dive_report(counts).drop("report_date"))


def flagged_try_deep_dive(log: DataFrame, gateway: DataFrame) -> DataFrame:
    """Compare deep dive rates to the previous week for each date a TRY funnel had red status."""
    candidates = enrich.try_candidates(log)
    window = staging.build_order_window(candidates)
    classified = enrich.materialize_classified(
        enrich.classify(candidates, gateway, window.hot_join_keys)
    )

    funnel_df = aggregate_try_funnels(contributions(classified, window, lit(False)))
    graded_rates = grade_daily_rates(daily_rates(daily_counts(funnel_df)))
    red_rates = graded_rates.filter(
        (col("metric") == rules.OVERALL) & (col("status") == RED)
    )
    flagged_dates = materialize(
        red_rates.select(col("first_date").alias("report_date")).distinct()
    )
    counts = deep_dive_counts(
        _diagnose_orders(classified), comparison_periods(flagged_dates)
    )
    reports = _deep_dive_report(counts).withColumn(
        "period", short_period_name(col("Period"))
    )
    measures = [name for name in reports.columns if name.endswith("_Pct")]
    rates = reports.unpivot(["report_date", "period"], measures, "measure", "rate")
    return delta_vs_baseline(rates, ["report_date", "measure"])
