"""Quarantine tables for rejected input rows. A row is removed once it passes validation."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.stored_table import StoredTable


def write_quarantine(
    rejected_df: DataFrame, input_keys_df: DataFrame, output_dir: str, table_name: str
) -> DataFrame:
    """Replace the quarantined rows matching ``input_keys_df`` with ``rejected_df``.

    ``input_keys_df`` holds the key column of all input rows. Returns the full quarantine table.
    """
    table = StoredTable(
        rejected_df.sparkSession,
        f"{output_dir}/quarantine/{table_name}",
        input_keys_df.columns,
    )
    table.swap(
        table.rows_matching(input_keys_df, like=rejected_df), rejected_df, "rejected"
    )
    return table.read()


def read_quarantine(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read the currently quarantined rows with their rejection reasons."""
    return StoredTable(spark, f"{output_dir}/quarantine/{table_name}").read()
