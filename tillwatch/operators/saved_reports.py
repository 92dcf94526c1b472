"""Parse and validate an archive of reports saved as JSON arrays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    isnull,
    posexplode_outer,
    size,
    when,
)

from tillwatch.functions.columns import first_matching_label, alias_columns
from tillwatch.functions.strict_json import parse_objects, typed_value
from tillwatch.operators.scorecard import (
    RATE_COLUMNS,
    REQUIRED_PERIODS,
    missing_periods,
    normalize_periods,
)
from tillwatch.sources.schemas import DAILY_REPORT, REPORT_MEASURES

RUN_COLUMNS = ("run_id", "storefront_id", "report_date")
OK = "ok"


def parse_report_objects(saved_reports: DataFrame) -> DataFrame:
    """Parse each payload into one typed row per JSON object, with its ``position`` in the array.

    A run with no objects yields one row of nulls; ``readable`` shows whether its payload parsed.
    """
    run_columns = [*RUN_COLUMNS, "saved_at"]
    parsed = saved_reports.withColumn(
        "objects", parse_objects(col("payload"), DAILY_REPORT.names)
    )
    objects = parsed.select(
        *run_columns,
        col("objects").isNotNull().alias("readable"),
        posexplode_outer("objects").alias("position", "object"),
    )
    fields = (
        typed_value(col("object")[f.name], f.dataType).alias(f.name)
        for f in DAILY_REPORT
    )
    return objects.select(*run_columns, "readable", "position", *fields)


def parse_runs(saved_reports: DataFrame) -> DataFrame:
    """Return one row per run and short period name. The functions below reuse its partitioning."""
    by_run = parse_report_objects(saved_reports).repartition("run_id")
    return normalize_periods(by_run, ["run_id"], col("position"))


def report_rows(runs: DataFrame) -> DataFrame:
    """Return the period rows of all readable runs, including incomplete runs."""
    return runs.dropna(subset="period").select(*RUN_COLUMNS, "period", *REPORT_MEASURES)


def validate_runs(runs: DataFrame) -> DataFrame:
    """Return each run's ``verdict`` and ``missing_periods``, plus ``null_rates`` for valid runs."""
    null_rate_count = sum(isnull(column).cast("int") for column in RATE_COLUMNS)
    aggregates = alias_columns(
        readable=F.max("readable"),
        missing=missing_periods(),
        null_rates=F.sum(when(col("period").isin(REQUIRED_PERIODS), null_rate_count)),
    )
    is_readable = col("readable")
    is_complete = size("missing") == 0
    result_columns = alias_columns(
        verdict=first_matching_label(
            {"unreadable": ~is_readable, "incomplete": ~is_complete}, otherwise=OK
        ),
        missing_periods=when(is_readable, array_join("missing", ",")),
        null_rates=when(is_complete, col("null_rates").cast("int")),
    )
    return runs.groupBy("run_id").agg(*aggregates).select("run_id", *result_columns)


def valid_reports(runs: DataFrame) -> DataFrame:
    """Return the four required period rows of each complete run."""
    required = runs.filter(col("period").isin(REQUIRED_PERIODS))
    period_count = count("*").over(Window.partitionBy("run_id"))
    complete = required.withColumn("found", period_count).filter(
        col("found") == len(REQUIRED_PERIODS)
    )
    return complete.select(*RUN_COLUMNS, "saved_at", "period", *REPORT_MEASURES)
