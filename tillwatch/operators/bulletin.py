"""Format the scorecard as a plain-text message for chat or email."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    rtrim,
    sort_array,
    struct,
    when,
)

from tillwatch import rules
from tillwatch.functions.columns import first_matching_label, alias_columns
from tillwatch.functions.rates import RED, YELLOW
from tillwatch.operators.scorecard import (
    build_funnel_headlines,
    scorecard_sort_keys,
    build_scorecard,
)

_TITLE = "Payment Success Rates - "
_LEGEND = (
    f"Against the last 7 days: ! down {-rules.YELLOW_THRESHOLD_PP:g}pp or more, "
    f"!! down {-rules.RED_THRESHOLD_PP:g}pp or more"
)
_HEADER = ("Period", "Overall", "CC", "Apple Pay", "PayPal", "Overall vs 7d")


def format_bulletins(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per report with a ``title`` and fixed-width ``text`` (legend and four tables).

    ``keys`` uniquely identify a report and must include ``report_date``.
    """
    rate_cells = (
        _append_status_marker(metric.lower(), f"{metric.lower()}_status")
        for metric in rules.METRICS
    )
    trend_suffix = when(col("trend") == RED, " falling").otherwise("")
    delta_cell = concat(
        _append_status_marker("delta_text", "overall_status"), trend_suffix
    )
    data_line = _format_line(
        col("period"), *rate_cells, when(isnotnull("trend"), delta_cell).otherwise("")
    )
    headline = coalesce("headline", "funnel")
    heading = concat_ws("\n", lit(""), headline, _format_line(*map(lit, _HEADER)))

    heading_rows = build_funnel_headlines(reports, keys).withColumn("line", heading)
    data_rows = build_scorecard(reports, keys).withColumn("line", data_line)
    # Each report has only 20 lines. Headings have a null period, so they sort above their tables.
    lines = sort_array(collect_list(struct(*scorecard_sort_keys(), "line")))["line"]
    message_cols = alias_columns(
        title=concat(lit(_TITLE), col("report_date").cast("string")),
        text=concat_ws("\n", lit(_LEGEND), lines),
    )
    return (
        heading_rows.unionByName(data_rows, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*message_cols)
    )


def _format_line(*cells: Column) -> Column:
    return rtrim(format_string("%-12s" * (len(cells) - 1) + "%s", *cells))


def _append_status_marker(text_col: str, status_col: str) -> Column:
    marker = first_matching_label(
        {" !": col(status_col) == YELLOW, " !!": col(status_col) == RED}, otherwise=""
    )
    return concat(coalesce(text_col, lit("-")), marker)
