"""Break down order outcomes by additional dimensions and measure what the daily report excludes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    least,
    lit,
    row_number,
    trunc,
    when,
    xxhash64,
)

from tillwatch import rules
from tillwatch.functions.columns import all_matching_labels, alias_columns, explode_rows
from tillwatch.functions.rates import success_rate
from tillwatch.functions.times import week_start
from tillwatch.operators.counts import daily_counts, with_rate
from tillwatch.operators.orders import site_parts
from tillwatch.sources.scratch import materialize

ALL = "ALL"


def _with_subtotal(df: DataFrame, dimension: str) -> DataFrame:
    return df.withColumn(dimension, explode(array(dimension, lit(ALL))))


def funnel_rate_cube(funnels: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each funnel's rate by month, site part and method, with ``ALL`` marking subtotals.

    Only the subtotal across methods needs order-level data. The others sum pre-aggregated cells.
    """
    prefix_by_method = {ALL: ""} | {
        method: f"{metric}_" for metric, method in rules.METHOD_BY_METRIC.items()
    }
    method_rows = explode_rows(
        alias_columns(
            pmt_method=lit(method),
            tried=col(f"{prefix}attempted"),
            paid=col(f"{prefix}success"),
        )
        for method, prefix in prefix_by_method.items()
    )
    base_counts = (
        funnels.join(site_parts(orders), "order_id", "left")
        .select(
            "funnel",
            trunc("first_date", "month").alias("month"),
            "site_part",
            method_rows,
        )
        .dropna(subset=["month", "tried"])
        .groupBy("funnel", "month", "site_part", "pmt_method")
        .agg(
            *alias_columns(
                attempts=count_if("tried"),
                successes=count_if(col("tried") & col("paid")),
            )
        )
        .withColumn("order_month", date_format("month", "yyyy-MM"))
        .withColumn(
            "site_part", coalesce(col("site_part").cast("string"), lit("unknown"))
        )
    )
    return with_rate(
        _with_subtotal(_with_subtotal(base_counts, "order_month"), "site_part")
        .groupBy("funnel", "order_month", "site_part", "pmt_method")
        .agg(*alias_columns(attempts=F.sum("attempts"), successes=F.sum("successes")))
    )


def fraud_exclusion_impact(funnels: DataFrame) -> DataFrame:
    """Count fraud-blocked card orders per day and funnel, with rates excluding and including them."""
    charge_funnels = funnels.filter(col("funnel") != rules.TRY_AUTH_FUNNEL.code)
    orders, attempts, successes = map(
        col, ("orders", "Overall_attempts", "Overall_successes")
    )
    metric_cols = alias_columns(
        order_count=orders,
        excluded_orders=orders - attempts,
        successes=successes,
        reported_rate=success_rate(successes, attempts),
        gross_rate=success_rate(successes, orders),
    )
    return daily_counts(charge_funnels).select("first_date", "funnel", *metric_cols)


def funnel_overlap(outcomes: DataFrame) -> DataFrame:
    """Count weekly orders by funnel combination, such as ``TryAuth+Buy``."""
    success_by_funnel = {
        funnel.code: F.max(when(col("funnel") == funnel.code, col("success")))
        for funnel in rules.FUNNELS
    }
    order_aggs = alias_columns(
        week_start=week_start(F.min("first_date")),
        funnels=array_join(
            all_matching_labels(
                {
                    code: success.isNotNull()
                    for code, success in success_by_funnel.items()
                }
            ),
            "+",
        ),
        paid_in_all=least(*success_by_funnel.values()),
    )
    orders = outcomes.dropna(subset="order_id").groupBy("order_id").agg(*order_aggs)
    return orders.groupBy("week_start", "funnels").agg(
        *alias_columns(order_count=count("*"), all_successful=count_if("paid_in_all"))
    )


def failed_order_sample(
    outcomes: DataFrame, per_stratum: int = 50, seed: int = 1
) -> DataFrame:
    """Return a reproducible uniform sample of failed orders per funnel and method, with weights.

    Selects the orders with the lowest seeded hash. Spark also applies the rank limit before the
    shuffle, so each task emits at most ``per_stratum`` orders for each stratum.
    """
    strata_cols = ["funnel", "pmt_method"]
    is_failure = col("attempted") & ~col("success") & col("order_id").isNotNull()
    failed_df = materialize(
        outcomes.filter(is_failure).select(*strata_cols, "order_id")
    )
    stratum_sizes = failed_df.groupBy(*strata_cols).agg(
        count("*").alias("stratum_orders")
    )

    sample_hash = xxhash64(lit(seed), *strata_cols, "order_id")
    rank = row_number().over(
        Window.partitionBy(*strata_cols).orderBy(sample_hash, "order_id")
    )
    ranked_df = failed_df.select(*strata_cols, rank.alias("pick_no"), "order_id")
    sample_df = ranked_df.filter(col("pick_no") <= per_stratum)
    weight = col("stratum_orders") / least("stratum_orders", lit(per_stratum))
    return sample_df.join(stratum_sizes, strata_cols).withColumn("weight", weight)
