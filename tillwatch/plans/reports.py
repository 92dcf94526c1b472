"""Queries for published reports, scorecards and the saved report archive."""

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analysis import backtest
from tillwatch.jobs import archive, reporting, warehousing
from tillwatch.operators import bulletin, deep_dive, periods, saved_reports, scorecard
from tillwatch.plans.dates import AS_OF
from tillwatch.sources.schemas import SAVED_REPORTS
from tillwatch.sources.scratch import materialize, new_scratch_path
from tillwatch.sources.tables import read_table, scan_transactions
from tillwatch.sources.warehouse import read_payments_for_rates, read_shop_for_rates


def daily_funnel_report(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Report the four funnels' overall and per-method rates for yesterday and three periods."""
    return reporting.run_daily_report(
        spark, data_dir, new_scratch_path(spark, "report"), as_of
    )


def try_deep_dive(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Report TRY auth and shipping for the gateway and PayPal, with shipping failures by cause."""
    return reporting.run_deep_dive(spark, data_dir, as_of)


def daily_scorecard(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Run the full morning pipeline and return yesterday's traffic-light scorecard."""
    return reporting.run_morning(
        spark, data_dir, new_scratch_path(spark, "morning"), as_of
    )


def warehouse_report_run(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Load the input tables into a new warehouse and return all metrics from both reports."""
    warehouse_dir = new_scratch_path(spark, "warehouse")
    database = f"tillwatch_{uuid.uuid4().hex}"
    return warehousing.run_warehouse(spark, data_dir, warehouse_dir, as_of, database)


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest past red alerts against post-retry outcomes to find confirmed and missed alerts."""
    return backtest.alert_backtest(read_shop_for_rates(spark, data_dir))


def flagged_try_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deep-dive rate changes for each day that a TRY funnel was graded red."""
    return deep_dive.flagged_try_deep_dive(*read_payments_for_rates(spark, data_dir))


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four reporting periods for each date in the log, with transaction coverage."""
    return periods.report_periods(scan_transactions(spark, data_dir))


def report_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily report for every past day, using the log as of the end of that day."""
    return reporting.backfill_history(
        spark, data_dir, new_scratch_path(spark, "backfill")
    )


def saved_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved JSON reports into typed rows with short period names."""
    runs = saved_reports.parse_runs(read_table(spark, data_dir, SAVED_REPORTS))
    return saved_reports.report_rows(runs)


def saved_report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved report and quarantine those that are malformed or incomplete."""
    return archive.validate_archive(
        spark, data_dir, new_scratch_path(spark, "validation")
    )


def saved_report_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scorecard for each valid saved report."""
    return archive.grade_archive(spark, data_dir, new_scratch_path(spark, "scorecards"))


def saved_report_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four funnel headlines for each valid saved report."""
    runs = saved_reports.parse_runs(read_table(spark, data_dir, SAVED_REPORTS))
    return scorecard.build_funnel_headlines(
        saved_reports.valid_reports(runs), ["run_id"]
    )


def saved_report_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid saved report as a message with a title, legend and four graded tables."""
    runs = saved_reports.parse_runs(read_table(spark, data_dir, SAVED_REPORTS))
    valid_reports = materialize(saved_reports.valid_reports(runs))
    return bulletin.format_bulletins(valid_reports, saved_reports.RUN_COLUMNS)


def report_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rates from the latest valid run per storefront and date, in long format."""
    return archive.consolidate_archive(
        spark, data_dir, new_scratch_path(spark, "rate-history")
    )
