"""Approximate metrics from bounded-size sketches, for when exact aggregation is expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    to_date,
    trunc,
)

from tillwatch.functions.columns import first_matching_label, alias_columns
from tillwatch.functions.times import seconds_between
from tillwatch.operators.enrich import is_decline, join_gateway
from tillwatch.operators.periods import (
    comparison_periods,
    aggregate_by_period,
    tag_periods,
)

# 2**14 registers: under 20 KB per day, with a standard error of 0.8 percent.
_DISTINCT_PRECISION = 14
# Quantiles are exact up to this many values; beyond that, rank error is under 0.1 percent.
_QUANTILE_SKETCH_SIZE = 4_096
# The count error per message is under 1/1,500 of the month's declines.
_TRACKED_MESSAGES = 5_000


def daily_order_sketches(log: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the active orders per ``txn_date``."""
    by_date = log.filter(col("txn_time").isNotNull()).groupBy(
        to_date("txn_time").alias("txn_date")
    )
    return by_date.agg(hll_sketch_agg("order_id", _DISTINCT_PRECISION).alias("sketch"))


def merge_order_sketches(one: DataFrame, other: DataFrame) -> DataFrame:
    """Merge two ``daily_order_sketches`` results without double-counting overlapping orders."""
    return (
        one.unionByName(other)
        .groupBy("txn_date")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def approx_period_orders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``active_orders`` per date and comparison period from sketches alone."""
    periods = comparison_periods(sketches.select(col("txn_date").alias("report_date")))
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("active_orders")
    estimates = aggregate_by_period(
        tag_periods(sketches, periods, "txn_date"), estimate
    )
    return estimates.select("report_date", "period", "active_orders")


def _quantiles(value: Column, percentiles: Sequence[int]) -> dict[str, Column]:
    """Build KLL quantile aggregates (``p50`` etc.) of an integer column, without interpolation."""
    sketch = kll_sketch_agg_bigint(value.cast("bigint"), _QUANTILE_SKETCH_SIZE)
    return {
        f"p{p}": kll_sketch_get_quantile_bigint(sketch, lit(p / 100))
        for p in percentiles
    }


def approx_amount_quantiles(attempts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 amount by month, type, method and outcome."""
    outcomes = {"success": col("succeeded"), "failure": ~col("succeeded")}
    grouped = attempts.groupBy(
        trunc(to_date("txn_time"), "month").alias("month_start"),
        "txn_type",
        "pmt_method",
        first_matching_label(outcomes, otherwise="unknown").alias("outcome"),
    )
    quantiles_cents = _quantiles(col("amount") * 100, (50, 90, 99))
    quantiles = {
        name: (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")
        for name, cents in quantiles_cents.items()
    }
    return grouped.agg(*alias_columns(attempts=count("*"), **quantiles))


def approx_arrival_lag(log: DataFrame, gateway: DataFrame) -> DataFrame:
    """Estimate daily ingestion lag, in seconds, for transactions and their first responses."""
    first_responses = gateway.groupBy("token").agg(
        F.min("loaded_at").alias("answered_at")
    )
    joined = join_gateway(log.filter(col("txn_time").isNotNull()), first_responses)
    arrivals = joined.unpivot(
        "txn_time",
        alias_columns(log=col("loaded_at"), gateway=col("answered_at")),
        "feed",
        "arrived_at",
    )
    lag = seconds_between(col("txn_time"), col("arrived_at"))
    lags_micros = {
        "max_lag": F.max("micros"),
        **_quantiles(col("micros"), (50, 95, 99)),
    }
    lags_seconds = {name: micros / 1e6 for name, micros in lags_micros.items()}
    return (
        arrivals.filter(col("arrived_at").isNotNull())
        .withColumn("micros", (lag * 10**6).cast("bigint"))
        .groupBy("feed", to_date("txn_time").alias("txn_date"))
        .agg(*alias_columns(txn_count=count("*"), **lags_seconds))
    )


def approx_frequent_declines(gateway: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the messages that account for at least ``min_share`` of each month's declines.

    The threshold is 75 percent of ``min_share`` to allow for sketch error: no qualifying message
    is missed, and none below half of ``min_share`` is included.
    """
    threshold = 0.75 * min_share
    top_k = call_function(
        "approx_top_k", "message", lit(int(2 / threshold)), lit(_TRACKED_MESSAGES)
    )
    monthly = (
        gateway.filter(is_decline() & col("message").isNotNull())
        .groupBy(trunc(to_date("loaded_at"), "month").alias("month_start"))
        .agg(*alias_columns(month_declines=count("*"), top=top_k))
    )
    return monthly.select(
        "month_start", inline("top").alias("message", "declines"), "month_declines"
    ).filter(col("declines") >= threshold * col("month_declines"))
