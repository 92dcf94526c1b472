"""Reporting periods: yesterday and the three overlapping periods it is compared with."""

import datetime as dt
from typing import TypeVar
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode_outer,
    lit,
    sequence,
    to_date,
    trunc,
    when,
)

from tillwatch import rules
from tillwatch.functions.columns import alias_columns, explode_rows
from tillwatch.sources.scratch import materialize

PERIOD_COLUMNS = ("report_date", "period", "sort_order", "d_start", "d_end")

# The date helpers accept either a single Python date or a date column.
Day = TypeVar("Day", dt.date, Column)


def business_today() -> dt.date:
    """Return today's date in the business time zone."""
    return dt.datetime.now(ZoneInfo(rules.BUSINESS_TIMEZONE)).date()


def report_date(as_of: Day) -> Day:
    """Return the report date for a run on ``as_of``, which is the previous day."""
    return _day_before(as_of)


def period_bounds(as_of: Day) -> tuple[Day, Day]:
    """Return the first and last dates covered by the periods of a run on ``as_of``."""
    yesterday = report_date(as_of)
    return previous_month_start(yesterday), yesterday


def previous_month_start(day: Day) -> Day:
    """Return the first day of the previous month, the earliest date in a report's periods."""
    return _month_start(_day_before(_month_start(day)))


def _day_before(day: Day) -> Day:
    return date_sub(day, 1) if isinstance(day, Column) else day - dt.timedelta(days=1)


def _month_start(day: Day) -> Day:
    return trunc(day, "month") if isinstance(day, Column) else day.replace(day=1)


def comparison_periods(
    dates: DataFrame, week_label: str = rules.LAST_WEEK.label
) -> DataFrame:
    """Return four rows per ``report_date``: ``period``, ``sort_order``, ``d_start`` and ``d_end``.

    Both bounds are inclusive. On the first of a month, the month-to-date period is empty, with
    ``d_end`` before ``d_start``.
    """
    day = col("report_date")
    month_start = trunc(day, "month")
    day_before = date_sub(day, 1)
    last_week = rules.LAST_WEEK._replace(label=week_label)
    date_ranges = {
        rules.PREVIOUS_MONTH: (previous_month_start(day), date_sub(month_start, 1)),
        rules.MONTH_TO_DATE: (month_start, day_before),
        last_week: (date_sub(day, rules.BASELINE_DAYS), day_before),
        rules.YESTERDAY: (day, day),
    }
    periods = explode_rows(
        alias_columns(
            period=lit(p.label), sort_order=lit(p.sort_order), d_start=start, d_end=end
        )
        for p, (start, end) in date_ranges.items()
    )
    return dates.select(day, periods)


def periods_as_of(
    spark: SparkSession, as_of: dt.date, week_label: str = rules.LAST_WEEK.label
) -> DataFrame:
    """Return the four ``comparison_periods`` for a run on ``as_of``."""
    yesterday = lit(report_date(as_of)).alias("report_date")
    return comparison_periods(
        spark.range(1, numPartitions=1).select(yesterday), week_label
    )


def logged_dates(log: DataFrame) -> DataFrame:
    """Count transactions per UTC date, returning ``report_date`` and ``txn_count``."""
    dates = log.select(to_date("txn_time").alias("report_date")).dropna()
    return dates.groupBy("report_date").agg(count("*").alias("txn_count"))


def tag_periods(
    rows: DataFrame, periods: DataFrame, date: str = "first_date"
) -> DataFrame:
    """Join each row to every period that contains its ``date``.

    Days without data are kept with null values, so ``aggregate_by_period`` returns every period.
    Exploding each period into its days (at most 31) turns the range join into an equi-join.
    """
    days = when(col("d_start") <= col("d_end"), sequence("d_start", "d_end"))
    return periods.withColumn(date, explode_outer(days)).join(rows, date, "left")


def aggregate_by_period(tagged: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate the output of ``tag_periods``. Sums for an empty period are null, not zero."""
    return tagged.groupBy(*PERIOD_COLUMNS).agg(*measures)


def sort_periods(report: DataFrame) -> DataFrame:
    """Sort one date's report for display, yesterday first, using the numbered period labels."""
    return report.orderBy(desc("Period"))


def report_periods(log: DataFrame) -> DataFrame:
    """Return the periods for every date in the log, with each period's transaction count."""
    dates = materialize(logged_dates(log))
    tagged = tag_periods(
        dates.toDF("txn_date", "rows"), comparison_periods(dates), "txn_date"
    )
    return aggregate_by_period(
        tagged, coalesce(F.sum("rows"), lit(0)).alias("txn_count")
    )
