"""Count orders by funnel and method. Daily counts are additive, so period rollups are cheap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, unix_date, when

from tillwatch import rules
from tillwatch.functions.columns import cached_expression, alias_columns, explode_rows
from tillwatch.functions.rates import (
    delta_pp,
    classify_status,
    success_rate,
    classify_trend,
)


@cached_expression
def order_counts() -> dict[str, Column]:
    """Map each count used in the rates to its predicate on ``order_funnels`` rows.

    An overall success requires an attempt, but a per-method success does not require one with that
    method: a reduced PayPal auth that recovers a card decline can push PayPal's rate above 100%.
    """
    predicates = {
        "orders": lit(True),
        f"{rules.OVERALL}_attempts": col("attempted"),
        f"{rules.OVERALL}_successes": col("attempted") & col("success"),
    }
    for metric in rules.METHOD_BY_METRIC:
        predicates[f"{metric}_attempts"] = col(f"{metric}_attempted")
        predicates[f"{metric}_successes"] = col(f"{metric}_success")
    return predicates


def daily_counts(funnel_df: DataFrame) -> DataFrame:
    """Aggregate ``order_counts`` by ``first_date`` and funnel, excluding orders with no date."""
    grouped = funnel_df.filter(col("first_date").isNotNull()).groupBy(
        "first_date", "funnel"
    )
    return grouped.agg(
        *(count_if(predicate).alias(name) for name, predicate in order_counts().items())
    )


def daily_rates(counts: DataFrame) -> DataFrame:
    """Unpivot ``daily_counts`` by metric into ``attempts``, ``successes`` and ``rate``."""
    metrics = explode_rows(
        alias_columns(
            metric=lit(metric),
            attempts=col(f"{metric}_attempts"),
            successes=col(f"{metric}_successes"),
        )
        for metric in rules.METRICS
    )
    return with_rate(counts.select("first_date", "funnel", metrics))


def with_rate(counts: DataFrame) -> DataFrame:
    """Add a ``rate`` column computed from ``successes`` and ``attempts``."""
    return counts.withColumn("rate", success_rate(col("successes"), col("attempts")))


def sum_over_baseline(
    column: str, *partition_cols: str, date: str = "first_date"
) -> Column:
    """Sum a daily count over the previous seven calendar days, or return 0 if none has data.

    Each window partition has one row per day, so its size is bounded by the date range.
    """
    window = Window.partitionBy(*partition_cols).orderBy(unix_date(date))
    return coalesce(
        F.sum(column).over(window.rangeBetween(-rules.BASELINE_DAYS, -1)), lit(0)
    )


def compare_to_baseline(rates: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``baseline`` (the previous seven days' pooled rate), ``delta_pp`` and ``status``."""
    baseline = success_rate(
        sum_over_baseline("successes", *partition_cols),
        sum_over_baseline("attempts", *partition_cols),
    )
    return (
        rates.withColumn("baseline", baseline)
        .withColumn("delta_pp", delta_pp(col("rate"), col("baseline")))
        .withColumn("status", classify_status(col("delta_pp")))
    )


def grade_daily_rates(rates: DataFrame) -> DataFrame:
    """Compare ``daily_rates`` to their baselines and add a ``trend`` for the overall rate."""
    trend = when(col("metric") == rules.OVERALL, classify_trend(col("delta_pp")))
    return (
        compare_to_baseline(rates, "funnel", "metric")
        .withColumn("trend", trend)
        .drop("successes")
    )
