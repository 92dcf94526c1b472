"""Read and write the daily report as JSON, the input format for grading."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillwatch.sources.partitioned import partition_writer
from tillwatch.sources.schemas import DAILY_REPORT


def write_report_json(report: DataFrame, path: str, report_date: dt.date) -> None:
    """Write a report as JSON Lines, keeping nulls and overwriting only its date partition."""
    output_df = report.withColumn("report_date", lit(report_date))
    partition_writer(output_df, "report_date").option("ignoreNullFields", False).json(
        path
    )


def read_report_json(
    spark: SparkSession,
    path: str,
    report_date: dt.date,
    schema: StructType = DAILY_REPORT,
) -> DataFrame:
    """Read the report for ``report_date``, failing on any malformed record."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    return reader.json(f"{path}/report_date={report_date.isoformat()}")


def read_report_array(spark: SparkSession, path: str) -> DataFrame:
    """Read a report from a file containing one JSON array of period rows, preserving order."""
    return spark.read.schema(DAILY_REPORT).json(path, mode="FAILFAST", multiLine=True)
