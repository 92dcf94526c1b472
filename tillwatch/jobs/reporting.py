"""Build, save and grade the daily report.

When the source is a warehouse (``catalog:<database>``), its order index and bucketed responses are used.
"""

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tillwatch import rules
from tillwatch.operators import enrich, periods, scorecard
from tillwatch.operators.bulletin import format_bulletins
from tillwatch.operators.daily_report import daily_funnel_report, replay_reports
from tillwatch.operators.deep_dive import try_deep_dive
from tillwatch.sources.partitioned import (
    partition_writer,
    read_partitions,
    list_partition_dates,
    write_partitions,
)
from tillwatch.sources.report_json import (
    read_report_array,
    read_report_json,
    write_report_json,
)
from tillwatch.sources.schemas import REPORT_HISTORY
from tillwatch.sources.scratch import materialize
from tillwatch.sources.warehouse import (
    read_order_index,
    read_payments_for_rates,
    read_shop_for_rates,
)


class IncompleteReportError(ValueError):
    """Raised when a report is missing periods required for grading."""


@contextmanager
def validated(report: DataFrame, report_date: dt.date) -> Iterator[DataFrame]:
    """Yield the report for the caller to write, then raise if any of the four periods is missing.

    The check uses an observed metric on that write, so it triggers no extra Spark job.
    """
    observation = Observation()
    yield report.observe(observation, scorecard.missing_periods().alias("missing"))
    if missing := observation.get["missing"]:
        raise IncompleteReportError(
            f"the report of {report_date} lacks: {', '.join(missing)}"
        )


def run_daily_report(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Build the daily report and save it as JSON under yesterday's date.

    Returns the saved report, yesterday first. ``as_of`` defaults to today in the business time zone.
    """
    saved_report = _save_report(
        spark, data_dir, output_dir, as_of or periods.business_today()
    )
    return periods.sort_periods(saved_report)


def _save_report(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: dt.date
) -> DataFrame:
    path = f"{output_dir}/daily_report"
    yesterday = periods.report_date(as_of)
    shop = read_shop_for_rates(spark, data_dir)
    spans = read_order_index(spark, data_dir)
    with validated(
        daily_funnel_report(shop, as_of, rules.FUNNELS, spans), yesterday
    ) as report:
        write_report_json(report, path, yesterday)
    return read_report_json(spark, path, yesterday)


def run_deep_dive(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Build the TRY deep dive, used to investigate a TRY funnel that is red on the scorecard."""
    as_of = as_of or periods.business_today()
    return try_deep_dive(
        *read_payments_for_rates(spark, data_dir),
        as_of,
        read_order_index(spark, data_dir),
    )


def run_morning(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Build and save the daily report, then publish a scorecard from the saved copy."""
    as_of = as_of or periods.business_today()
    report = _save_report(spark, data_dir, output_dir, as_of)
    return _publish_scorecard(report, output_dir, periods.report_date(as_of))


def grade_report_file(
    spark: SparkSession, report_file: str, output_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Publish the scorecard for an external report supplied as a JSON array."""
    yesterday = periods.report_date(as_of or periods.business_today())
    return _grade_report(read_report_array(spark, report_file), output_dir, yesterday)


def grade_saved_report(
    spark: SparkSession, output_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Publish the scorecard for the report that an upstream job saved under yesterday's date."""
    yesterday = periods.report_date(as_of or periods.business_today())
    saved_report = read_report_json(spark, f"{output_dir}/daily_report", yesterday)
    return _grade_report(saved_report, output_dir, yesterday)


def _grade_report(
    input_report: DataFrame, output_dir: str, report_date: dt.date
) -> DataFrame:
    with validated(input_report, report_date) as report:
        materialized_report = materialize(report)
    return _publish_scorecard(materialized_report, output_dir, report_date)


def _publish_scorecard(
    report: DataFrame, output_dir: str, report_date: dt.date
) -> DataFrame:
    """Write a validated report's headlines, bulletin and scorecard, and return the scorecard.

    The scorecard is written last, so its presence marks the date as complete.
    """
    keys = ["report_date"]
    dated_report = report.coalesce(1).withColumns(
        {"report_date": lit(report_date), "position": monotonically_increasing_id()}
    )
    period_df = scorecard.normalize_periods(dated_report, keys, col("position"))
    period_df = period_df.filter(col("period").isin(scorecard.REQUIRED_PERIODS))
    headlines = scorecard.build_funnel_headlines(period_df, keys)
    bulletin = format_bulletins(period_df, keys)
    partition_writer(headlines, "report_date").parquet(f"{output_dir}/headlines")
    partition_writer(bulletin, "report_date").parquet(f"{output_dir}/bulletin")
    scorecard_df = scorecard.build_scorecard(period_df, keys)
    stored_df = write_partitions(scorecard_df, f"{output_dir}/scorecard", "report_date")
    return stored_df.filter(col("report_date") == report_date).orderBy(
        *scorecard.scorecard_sort_keys()
    )


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_date: dt.date | None = None,
    last_date: dt.date | None = None,
    only_missing: bool = False,
) -> DataFrame:
    """Backfill the date-partitioned report history for a range of logged dates (all by default).

    Each date partition is overwritten, so an interrupted run is safe to retry. With
    ``only_missing``, it resumes from the first missing date instead. Returns the entire history.
    """
    path = f"{output_dir}/report_history"
    shop = read_shop_for_rates(spark, data_dir)
    if last_date:
        shop = shop._replace(
            log=enrich.filter_before_date(shop.log, last_date + dt.timedelta(days=1))
        )
    date_filter = col("report_date") >= first_date if first_date else lit(True)
    if only_missing:
        date_filter &= ~col("report_date").isin(list_partition_dates(spark, path))
        missing_dates = periods.logged_dates(
            enrich.filter_by_date_range(shop.log, first_date, None)
        ).filter(date_filter)
        (first_date,) = missing_dates.agg(F.min("report_date")).first()
        if first_date is None:
            return read_partitions(spark, path, REPORT_HISTORY)
    history = replay_reports(
        shop, first_date, spans=read_order_index(spark, data_dir)
    ).filter(date_filter)
    return write_partitions(history, path, "report_date", many_small=True)
