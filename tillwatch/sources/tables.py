"""Batch and streaming readers for the input tables.

``data_dir`` is a directory with one ``<table>.parquet`` file or subdirectory per table.
Alternatively, ``catalog:<database>`` reads tables and views with the same names from the Spark
catalog, and ``catalog:`` alone reads temporary views and the current database.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tillwatch.functions.times import to_utc_ntz
from tillwatch.sources import schemas
from tillwatch.sources.folders import Folder
from tillwatch.sources.schemas import BUCKETED, Table

CATALOG_PREFIX = "catalog:"


class MissingTableError(ValueError):
    """Raised when a table or view is not found in the catalog."""


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def _resolve_schema(source_df: DataFrame, table: Table, table_name: str) -> StructType:
    """Return the required fields of ``table`` plus any optional fields present in ``source_df``.

    Missing required columns raise an error. Spark would otherwise fill them with nulls, and the
    job would silently publish incorrect rates.
    """
    source_columns = {column.lower() for column in source_df.columns}
    if missing := [
        column for column in table.schema.names if column not in source_columns
    ]:
        raise MissingColumnsError(
            f"{table_name} lacks needed columns: {', '.join(missing)}"
        )
    return StructType(
        [*table.schema, *(f for f in table.optional if f.name in source_columns)]
    )


def _cast_to_schema(source_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to ``schema``. Zoned timestamps convert to NTZ in UTC, ignoring the session time zone."""
    source_types = {field.name.lower(): field.dataType for field in source_df.schema}

    def cast_field(field: StructField) -> Column:
        needs_utc = (source_types[field.name], field.dataType) == (
            TimestampType(),
            TimestampNTZType(),
        )
        column = col(field.name)
        return (to_utc_ntz(column) if needs_utc else column.cast(field.dataType)).alias(
            field.name
        )

    return source_df.select(*map(cast_field, schema))


def _qualified_table_name(data_dir: str, table: Table) -> str:
    return f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table.name}".lstrip(".")


def sql_source(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the reference to an input table for use in a SQL ``FROM`` clause."""
    if data_dir.startswith(CATALOG_PREFIX):
        return _qualified_table_name(data_dir, table)
    path = Folder(spark, f"{data_dir}/{table.name}.parquet").uri()
    return f"parquet.`{path.replace('`', '``')}`"


def read_catalog_table(spark: SparkSession, table_name: str, table: Table) -> DataFrame:
    """Read a table or view with ``table``'s schema, recording lookup key bucketing in metadata."""
    if not spark.catalog.tableExists(table_name):
        raise MissingTableError(f"no table or view is named {table_name}")
    source_df = spark.table(table_name)
    df = _cast_to_schema(source_df, _resolve_schema(source_df, table, table_name))
    if table.lookup_key:
        bucket_columns = [
            c.name.lower() for c in spark.catalog.listColumns(table_name) if c.isBucket
        ]
        df = df.withMetadata(
            table.lookup_key, {BUCKETED: bucket_columns == [table.lookup_key]}
        )
    return df


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``table`` with its declared schema, raising if a required column is missing."""
    if data_dir.startswith(CATALOG_PREFIX):
        return read_catalog_table(spark, _qualified_table_name(data_dir, table), table)
    path = f"{data_dir}/{table.name}.parquet"
    schema = _resolve_schema(spark.read.parquet(path), table, table.name)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Validate the required columns of ``table`` and stream its files, oldest first."""
    read_table(spark, data_dir, table)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if data_dir.startswith(CATALOG_PREFIX):
        return _cast_to_schema(
            reader.table(_qualified_table_name(data_dir, table)), table.schema
        )
    # The file source accepts a directory or a glob, and only a glob can also match a single file.
    path_glob = f"{data_dir}/{{{table.name}.parquet}}"
    stream_df = reader.schema(table.schema).parquet(path_glob, recursiveFileLookup=True)
    return stream_df.select(*table.schema.names)


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment log without load timestamps, keeping ``txn_date`` if it is present."""
    return read_table(spark, data_dir, schemas.REPORTED_LOG)


def scan_gateway_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gateway responses without load timestamps."""
    return read_table(spark, data_dir, schemas.REPORTED_RESPONSES)


def scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the orders, including the site section where each was placed."""
    return read_table(spark, data_dir, schemas.SHOP_ORDERS)


def scan_recurring_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the billing counters for subscription orders."""
    return read_table(spark, data_dir, schemas.RECURRING_ORDERS)


class PaymentTables(NamedTuple):
    """The two input tables that determine each payment's outcome."""

    log: DataFrame
    gateway: DataFrame


class ShopTables(NamedTuple):
    """The four input tables used to compute funnel rates."""

    log: DataFrame
    gateway: DataFrame
    orders: DataFrame
    recurring: DataFrame


def read_payments(spark: SparkSession, data_dir: str) -> PaymentTables:
    """Read the payment log and gateway responses."""
    return PaymentTables(
        scan_transactions(spark, data_dir), scan_gateway_report(spark, data_dir)
    )


def read_payments_with_load_time(spark: SparkSession, data_dir: str) -> PaymentTables:
    """Read the payment log and gateway responses, each with ``loaded_at``."""
    tables = (schemas.TRANSACTIONS, schemas.GATEWAY_REPORT)
    return PaymentTables(*(read_table(spark, data_dir, table) for table in tables))


def read_shop(spark: SparkSession, data_dir: str) -> ShopTables:
    """Read the payment log, gateway responses and both order tables."""
    log, gateway = read_payments(spark, data_dir)
    return ShopTables(
        log,
        gateway,
        scan_orders(spark, data_dir),
        scan_recurring_orders(spark, data_dir),
    )


def read_shop_from_catalog(
    spark: SparkSession,
    log_table: str,
    gateway_table: str,
    orders_table: str,
    recurring_table: str,
) -> ShopTables:
    """Read the four shop inputs from the given catalog tables or views."""
    return ShopTables(
        read_catalog_table(spark, log_table, schemas.REPORTED_LOG),
        read_catalog_table(spark, gateway_table, schemas.REPORTED_RESPONSES),
        read_catalog_table(spark, orders_table, schemas.SHOP_ORDERS),
        read_catalog_table(spark, recurring_table, schemas.RECURRING_ORDERS),
    )
