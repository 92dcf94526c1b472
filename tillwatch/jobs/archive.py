"""Validate, grade and consolidate the archive of saved reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, struct

from tillwatch.operators import saved_reports
from tillwatch.operators.saved_reports import RUN_COLUMNS
from tillwatch.operators.scorecard import build_scorecard, unpivot_report
from tillwatch.sources.partitioned import merge_partitions, replace_by_keys
from tillwatch.sources.quarantine import write_quarantine
from tillwatch.sources.schemas import SAVED_REPORTS
from tillwatch.sources.scratch import materialize
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import read_table


def validate_archive(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Validate every saved report and quarantine the rejected ones with their payloads."""
    reports = read_table(spark, data_dir, SAVED_REPORTS)
    verdicts = materialize(
        saved_reports.validate_runs(saved_reports.parse_runs(reports))
    )
    rejected = verdicts.filter(col("verdict") != saved_reports.OK).drop("null_rates")
    write_quarantine(
        reports.join(rejected, "run_id"),
        reports.select("run_id"),
        output_dir,
        "saved_reports",
    )
    return verdicts


def grade_archive(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Build a scorecard for each valid saved report and upsert it into the scorecard table."""
    runs = saved_reports.parse_runs(read_table(spark, data_dir, SAVED_REPORTS))
    scorecards = build_scorecard(saved_reports.valid_reports(runs), RUN_COLUMNS)
    path = f"{output_dir}/saved_scorecards"
    return merge_partitions(scorecards, path, "report_date", replace_by_keys("run_id"))


def get_rate_history_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of the latest run per storefront and date, with nested long-form rates."""
    return StoredTable(
        spark, f"{output_dir}/rate_history", ["storefront_id", "report_date"]
    )


def upsert_runs(history: StoredTable, reports: DataFrame) -> None:
    """Upsert valid runs from ``reports`` by storefront and date, fully replacing older runs."""
    run_keys = [*RUN_COLUMNS, "saved_at"]
    rates = unpivot_report(
        saved_reports.valid_reports(saved_reports.parse_runs(reports)), run_keys
    )
    rates_array = collect_list(struct("period", "funnel", "metric", "rate")).alias(
        "rates"
    )
    history.upsert(
        materialize(rates.groupBy(*run_keys).agg(rates_array)),
        struct("saved_at", "run_id"),
        "runs",
    )


def consolidate_archive(
    spark: SparkSession, data_dir: str, output_dir: str, batches: int = 3
) -> DataFrame:
    """Merge the saved reports into the rate history in separately committed ``batches``.

    Returns the history. The latest valid run per storefront and date is kept in any batch order.
    """
    reports = read_table(spark, data_dir, SAVED_REPORTS)
    history = get_rate_history_table(spark, output_dir)
    probabilities = [i / batches for i in range(1, batches)]
    boundaries = (
        reports.approxQuantile("run_id", probabilities, 0.01) if probabilities else []
    )
    remaining = reports
    for boundary in boundaries:
        upsert_runs(history, remaining.filter(col("run_id") <= boundary))
        remaining = remaining.filter(col("run_id") > boundary)
    upsert_runs(history, remaining)
    return history.read().select(*history.keys, inline("rates"), "run_id")
