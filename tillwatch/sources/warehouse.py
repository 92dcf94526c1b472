"""Plain Spark tables, laid out so report cost scales with the date range, not the full history.

========================  ============================  =========================================
Table                     Layout                        Read optimization
========================  ============================  =========================================
``payment_transactions``  partitioned by ``txn_date``   prunes partitions outside the date range
``order_spans``           partitioned by ``last_date``  avoids scanning history for order starts
``token_responses``       bucketed by ``token``         avoids the join's gateway-side shuffle
``gateway_report``        Bloom filters on ``token``    skips row groups in small token lookups
========================  ============================  =========================================

All state is stored in the files, so the tables can be reopened without a persistent metastore.
"""

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillwatch.sources import schemas
from tillwatch.sources.folders import Folder
from tillwatch.sources.schemas import LOG_DATE_COLUMN, Table
from tillwatch.sources.tables import (
    CATALOG_PREFIX,
    PaymentTables,
    ShopTables,
    read_payments,
    read_table,
    scan_orders,
    scan_recurring_orders,
    scan_transactions,
    sql_source,
)

LOG = schemas.TRANSACTIONS.name
RESPONSES = schemas.GATEWAY_REPORT.name
ORDER_SPANS = schemas.ORDER_SPANS.name
TOKEN_RESPONSES = "token_responses"

# A row group is read if any token in a batch passes its Bloom filter, so this must be very low.
_FALSE_POSITIVE_RATE = 1e-6
# Marks a database as a warehouse. Without it, tables named like the index tables are not trusted.
_DATABASE_COMMENT = "tillwatch warehouse"


class Warehouse:
    """Tables under ``root_dir``, registered in the catalog as ``database`` and created if missing.

    ``buckets`` defaults to ``spark.sql.shuffle.partitions`` and is fixed by the initial load. Each
    bucket is read by one task, so choose the count for the eventual total volume of responses.
    """

    def __init__(
        self,
        spark: SparkSession,
        root_dir: str,
        database: str,
        buckets: int | None = None,
        rows_per_group: int = 400_000,
    ):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"a database name has only letters, digits and _, unlike {database!r}"
            )
        self._spark = spark
        self.root = Folder(spark, root_dir).uri()
        self.database = database
        definition = f"COMMENT '{_DATABASE_COMMENT}' LOCATION {{root}}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} {definition}", root=self.root
        )
        location = unquote(spark.catalog.getDatabase(database).locationUri)
        if location != self.root:
            raise ValueError(f"the database {database} already stands for {location}")

        # Reuse the existing bucket count: reading with a different one would drop join matches.
        existing_counts = re.findall(
            rf"{TOKEN_RESPONSES}-(\d+)", " ".join(Folder(spark, root_dir).names())
        )
        requested_count = buckets or spark.conf.get("spark.sql.shuffle.partitions")
        self.buckets = int(existing_counts[0] if existing_counts else requested_count)

        log_schema_ddl = (
            f"{schemas.TRANSACTIONS.schema.toDDL()}, {LOG_DATE_COLUMN} DATE"
        )
        self._declare(LOG, log_schema_ddl, f"PARTITIONED BY ({LOG_DATE_COLUMN})")
        self._declare(
            ORDER_SPANS,
            schemas.ORDER_SPANS.schema.toDDL(),
            "PARTITIONED BY (last_date)",
        )
        self._declare(
            TOKEN_RESPONSES,
            schemas.REPORTED_RESPONSES.schema.toDDL(),
            f"CLUSTERED BY (token) SORTED BY (token) INTO {self.buckets} BUCKETS",
            suffix=f"-{self.buckets}",
        )
        options = {
            "block.row.count.limit": rows_per_group,
            "bloom.filter.expected.ndv#token": rows_per_group,
            "bloom.filter.fpp#token": _FALSE_POSITIVE_RATE,
            "bloom.filter.max.bytes": 16 * rows_per_group,
            "enable.dictionary#token": "false",
        }
        options_sql = ", ".join(
            f"'parquet.{key}' = '{value}'" for key, value in options.items()
        )
        self._declare(
            RESPONSES, schemas.GATEWAY_REPORT.schema.toDDL(), f"OPTIONS ({options_sql})"
        )

    def name(self, table: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.database}.{table}"

    def read(self, table: str) -> DataFrame:
        """Read a warehouse table or view."""
        return self._spark.table(self.name(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to a table as new files, following the table's layout."""
        df.select(*self.read(table).columns).write.insertInto(self.name(table))

    def link(self, table: Table, data_dir: str) -> None:
        """Create or replace a view over an externally maintained input table."""
        columns = ", ".join(read_table(self._spark, data_dir, table).columns)
        source = sql_source(self._spark, data_dir, table)
        view = self.name(table.name)
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {source}"
        )

    def inventory(self) -> DataFrame:
        """Return the ``rows``, ``files`` and ``bytes`` totals for each non-empty ``table``."""

        def compute_table_stats(table: str) -> DataFrame:
            file_stats_df = (
                self.read(table)
                .groupBy("_metadata.file_path", "_metadata.file_size")
                .count()
            )
            return file_stats_df.groupBy(lit(table).alias("table")).agg(
                F.sum("count").alias("rows"),
                count("*").alias("files"),
                F.sum("file_size").alias("bytes"),
            )

        tables = (LOG, ORDER_SPANS, TOKEN_RESPONSES, RESPONSES)
        return reduce(DataFrame.union, map(compute_table_stats, tables)).orderBy(
            "table"
        )

    def _declare(
        self, table: str, schema_ddl: str, layout: str, suffix: str = ""
    ) -> None:
        name = self.name(table)
        path = f"{self.root}/{table}{suffix}.parquet"
        definition = f"({schema_ddl}) USING parquet {layout} LOCATION {{path}}"
        self._spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}", path=path)
        # An interrupted load may have written partitions without registering them in the catalog.
        if layout.startswith("PARTITIONED") and Folder(self._spark, path).names():
            self._spark.catalog.recoverPartitions(name)
        self._spark.catalog.refreshTable(name)


def _is_warehouse(spark: SparkSession, data_dir: str) -> bool:
    database = (
        data_dir.removeprefix(CATALOG_PREFIX)
        if data_dir.startswith(CATALOG_PREFIX)
        else None
    )
    if not database or not spark.catalog.databaseExists(database):
        return False
    return spark.catalog.getDatabase(database).description == _DATABASE_COMMENT


def read_payments_for_rates(spark: SparkSession, data_dir: str) -> PaymentTables:
    """Read payments for jobs that need no messages, using a warehouse's bucketed responses if any."""
    if not _is_warehouse(spark, data_dir):
        return read_payments(spark, data_dir)
    bucketed_table = schemas.REPORTED_RESPONSES._replace(name=TOKEN_RESPONSES)
    return PaymentTables(
        scan_transactions(spark, data_dir), read_table(spark, data_dir, bucketed_table)
    )


def read_shop_for_rates(spark: SparkSession, data_dir: str) -> ShopTables:
    """Read the tables from ``read_payments_for_rates`` plus both order tables."""
    log, gateway = read_payments_for_rates(spark, data_dir)
    return ShopTables(
        log,
        gateway,
        scan_orders(spark, data_dir),
        scan_recurring_orders(spark, data_dir),
    )


def read_order_index(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the order spans, or return ``None`` if ``data_dir`` is not a warehouse."""
    if not _is_warehouse(spark, data_dir):
        return None
    return read_table(spark, data_dir, schemas.ORDER_SPANS)
