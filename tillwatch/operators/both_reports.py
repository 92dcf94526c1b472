"""Build the daily report and the TRY deep dive from a shared log scan, and pivot them by period."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillwatch.operators import daily_report, deep_dive, enrich
from tillwatch.operators.outcomes import PURCHASE_FUNNELS, TRY_FUNNELS
from tillwatch.operators.recent import recent_payments
from tillwatch.sources.tables import ShopTables

DAILY, DEEP_DIVE = "daily", "deep_dive"

# Period labels differ between the two reports but share the same numbered prefix.
_COLUMN_BY_PERIOD = {
    "P4": "yesterday",
    "P3": "last_7d",
    "P2": "mtd",
    "P1": "prev_month",
}


def build_both_reports(
    shop: ShopTables, as_of: dt.date, spans: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the ``DAILY`` and ``DEEP_DIVE`` reports for the run date ``as_of``.

    Their TRY metrics come from one materialized gateway join, so they reflect the same rows even
    during a concurrent load. BUY and SUB read only the reported days.
    """
    recent = recent_payments(
        shop.log, shop.gateway, deep_dive.lookback_start_date(as_of), spans
    )
    recent = recent._replace(rows=enrich.materialize_classified(recent.rows))
    try_funnels = daily_report.build_funnels_from_recent(
        recent, shop, as_of, TRY_FUNNELS
    )
    purchase_funnels = daily_report.reported_funnels(shop, as_of, PURCHASE_FUNNELS)
    return {
        DAILY: daily_report.build_report_from_funnels(
            try_funnels.unionByName(purchase_funnels), as_of
        ),
        DEEP_DIVE: deep_dive.build_deep_dive_from_recent(recent, as_of),
    }


def pivot_by_period(reports: dict[str, DataFrame]) -> DataFrame:
    """Pivot to one row per ``report`` and ``measure``, with a double column for each period."""

    def unpivot_report(name: str, report: DataFrame) -> DataFrame:
        measures = [
            col(column).cast("double") for column in report.drop("Period").columns
        ]
        wide_df = report.select(lit(name).alias("report"), "Period", *measures)
        return wide_df.unpivot(["report", "Period"], None, "measure", "value")

    period_aggs = (
        F.max(when(col("Period").startswith(prefix), col("value"))).alias(column)
        for prefix, column in _COLUMN_BY_PERIOD.items()
    )
    long_df = reduce(
        DataFrame.union, (unpivot_report(*entry) for entry in reports.items())
    )
    return long_df.groupBy("report", "measure").agg(*period_aggs)
