"""Compare each report with its seven-day baseline and format the results for display.

The DataFrame transformations take ``keys``, the columns that identify a report, so the same code
handles a single daily report or an archive of millions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    format_number,
    lit,
    row_number,
    when,
)

from tillwatch import rules
from tillwatch.functions.columns import (
    all_matching_labels,
    cached_expression,
    first_matching_label,
    alias_columns,
    explode_rows,
)
from tillwatch.functions.rates import (
    delta_pp,
    delta_text,
    format_rate,
    classify_status,
    classify_trend,
)

REQUIRED_PERIODS = sorted(period.name for period in rules.PERIODS)
RATE_COLUMNS = [
    f"{funnel.code}_{metric}" for funnel in rules.FUNNELS for metric in rules.METRICS
]


def short_period_name(label: Column) -> Column:
    """Map a period label to its short scorecard name, leaving unknown labels unchanged."""
    return coalesce(
        first_matching_label({p.name: label == p.label for p in rules.PERIODS}), label
    )


def normalize_periods(
    reports: DataFrame, keys: Sequence[str], position: Column
) -> DataFrame:
    """Map ``Period`` to a short ``period`` and deduplicate, keeping the highest ``position``."""
    normalized = reports.withColumn("Period", short_period_name(col("Period")))
    period_window = Window.partitionBy(*keys, "Period").orderBy(position.desc())
    deduplicated = normalized.withColumn(
        "_rank", row_number().over(period_window)
    ).filter("_rank = 1")
    return deduplicated.drop("_rank").withColumnRenamed("Period", "period")


def missing_periods() -> Column:
    """Return an aggregate expression listing a report's missing required periods, sorted.

    Periods match by label or short name. A report with no rows is missing all of them.
    """
    period = short_period_name(col("period"))
    return all_matching_labels(
        {name: count_if(period == name) == 0 for name in REQUIRED_PERIODS}
    )


def unpivot_report(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot to one ``rate`` row per report, period, funnel and metric, keeping null rates."""
    rate_rows = [
        alias_columns(
            funnel=lit(funnel.code),
            metric=lit(metric),
            rate=col(f"{funnel.code}_{metric}"),
        )
        for funnel in rules.FUNNELS
        for metric in rules.METRICS
    ]
    return reports.select(*keys, "period", explode_rows(rate_rows))


def _value_in_period(period: rules.Period, column: str) -> Column:
    return F.max(when(col("period") == period.name, col(column)))


def delta_vs_baseline(rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return yesterday's ``rate``, the seven-day ``baseline`` and ``delta_pp`` per ``keys``."""
    aggregates = alias_columns(
        rate=_value_in_period(rules.YESTERDAY, "rate"),
        baseline=_value_in_period(rules.LAST_WEEK, "rate"),
    )
    comparison = rates.groupBy(*keys).agg(*aggregates)
    return comparison.withColumn("delta_pp", delta_pp(col("rate"), col("baseline")))


def build_scorecard(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build sixteen formatted rows per report, one per funnel and period.

    Status, delta and trend are populated only for yesterday's rows.
    """
    report_window = Window.partitionBy(*keys)
    baselines = {
        f"{column}_baseline": _value_in_period(rules.LAST_WEEK, column).over(
            report_window
        )
        for column in RATE_COLUMNS
    }
    return (
        reports.filter(col("period").isin(REQUIRED_PERIODS))
        .withColumns(baselines)
        .select(*keys, "period", _rates_by_funnel())
        .select(*keys, "funnel", "period", *_formatted_metric_columns())
    )


@cached_expression
def _rates_by_funnel() -> Column:
    metric_columns = [
        f"{metric}{suffix}" for metric in rules.METRICS for suffix in ("", "_baseline")
    ]

    def build_funnel_row(funnel: rules.Funnel) -> list[Column]:
        values = (
            col(f"{funnel.code}_{column}").alias(column) for column in metric_columns
        )
        return [lit(funnel.title).alias("funnel"), *values]

    return explode_rows(map(build_funnel_row, rules.FUNNELS))


@cached_expression
def _formatted_metric_columns() -> list[Column]:
    is_yesterday = col("period") == rules.YESTERDAY.name
    deltas = {m: delta_pp(col(m), col(f"{m}_baseline")) for m in rules.METRICS}
    return [
        *(format_rate(col(metric)).alias(metric.lower()) for metric in rules.METRICS),
        *(
            when(is_yesterday, classify_status(d)).alias(f"{m.lower()}_status")
            for m, d in deltas.items()
        ),
        when(is_yesterday, delta_text(deltas[rules.OVERALL])).alias("delta_text"),
        when(is_yesterday, classify_trend(deltas[rules.OVERALL])).alias("trend"),
    ]


def build_funnel_headlines(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the headline for each funnel's table, along with yesterday's ``attempts`` count."""

    def build_headline_row(funnel: rules.Funnel) -> list[Column]:
        attempts = col(f"{funnel.code}_Total")
        suffix = " attempts yesterday" + (f"  ({funnel.note})" if funnel.note else "")
        headline = concat(
            lit(f"{funnel.title} - "), format_number(attempts, 0), lit(suffix)
        )
        return alias_columns(
            funnel=lit(funnel.title), attempts=attempts, headline=headline
        )

    yesterday = reports.filter(col("period") == rules.YESTERDAY.name)
    return yesterday.select(*keys, explode_rows(map(build_headline_row, rules.FUNNELS)))


def scorecard_sort_keys() -> list[Column]:
    """Return sort keys that order a scorecard by funnel, then by period with yesterday first."""
    funnel_titles = [funnel.title for funnel in rules.FUNNELS]
    period_names = [period.name for period in reversed(rules.PERIODS)]
    return [
        array_position(lit(funnel_titles), col("funnel")),
        array_position(lit(period_names), col("period")),
    ]
