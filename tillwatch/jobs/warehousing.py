"""Load batches into the warehouse and publish both reports from catalog tables.

Loads are append-only and idempotent, so batches may overlap or arrive out of order, and an
interrupted load is safe to retry. The log is written last, so a report never reads a row whose
order is not indexed yet. Changes that cannot be appended require a rebuild, which writes a new
warehouse while the old one continues to serve reports.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date

from tillwatch.analysis.layout import audit_warehouse_layout
from tillwatch.operators import enrich, periods
from tillwatch.operators.both_reports import (
    DAILY,
    DEEP_DIVE,
    build_both_reports,
    pivot_by_period,
)
from tillwatch.operators.change_feed import apply_change_feed
from tillwatch.operators.narrowing import semi_join_on_keys
from tillwatch.operators.recent import order_spans, merge_order_spans
from tillwatch.sources import schemas
from tillwatch.sources.folders import Folder
from tillwatch.sources.partitioned import build_partition_filter
from tillwatch.sources.report_json import read_report_json, write_report_json
from tillwatch.sources.schemas import LOG_DATE_COLUMN
from tillwatch.sources.scratch import materialize
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import (
    MissingTableError,
    read_shop_from_catalog,
    read_payments_with_load_time,
    read_catalog_table,
    read_table,
)
from tillwatch.sources.warehouse import (
    LOG,
    ORDER_SPANS,
    RESPONSES,
    TOKEN_RESPONSES,
    Warehouse,
)

_ORDER_TABLES = (schemas.SHOP_ORDERS, schemas.RECURRING_ORDERS)
_REPORT_DIRS = {DAILY: "daily_report", DEEP_DIVE: "deep_dive"}


class InconsistentWarehouseError(ValueError):
    """Raised when a warehouse's tables are inconsistent with each other."""


def add_transactions(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Append new log rows to their UTC date partition (or the null one) and index their orders.

    Rows whose ``txn_id`` already exists in their partition are skipped; stored rows are immutable.
    Only the batch's partitions are read. The index is written first: a lagging index would let an
    old order's retry count as a new order, while one ahead of the log just reflects the batch early.
    """
    dated_df = batch_df.withColumn(LOG_DATE_COLUMN, to_date("txn_time"))
    partition_filter = build_partition_filter(dated_df, LOG_DATE_COLUMN)
    dedup_key = struct("txn_id", LOG_DATE_COLUMN)
    existing_keys = (
        warehouse.read(LOG).filter(partition_filter).select(dedup_key.alias("known"))
    )
    new_df = dated_df.join(existing_keys, dedup_key == col("known"), "left_anti")
    _widen_spans(warehouse, materialize(order_spans(new_df)))
    warehouse.append(LOG, new_df.hint("rebalance", LOG_DATE_COLUMN))


def _widen_spans(warehouse: Warehouse, spans: DataFrame) -> None:
    """Append the merged span of each new or extended order. Superseded spans are harmless."""
    existing_spans = semi_join_on_keys(
        warehouse.read(ORDER_SPANS), spans.select("order_id")
    )
    existing_spans = materialize(merge_order_spans(existing_spans))
    changed_spans = merge_order_spans(existing_spans.unionByName(spans)).subtract(
        existing_spans
    )
    warehouse.append(ORDER_SPANS, changed_spans.hint("rebalance", "last_date"))


def add_responses(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Append new gateway responses to the full table and the token-bucketed table used for rates.

    Responses have no primary key, so each row keeps its highest duplicate count in any one batch.
    """
    loaded_at = col("loaded_at")
    bounds = batch_df.agg(
        F.min(loaded_at).cast("string"), F.max(loaded_at).cast("string")
    ).first()
    in_batch_range = loaded_at.between(
        *(lit(bound).cast("timestamp_ntz") for bound in bounds)
    )
    existing_df = warehouse.read(RESPONSES).filter(in_batch_range | loaded_at.isNull())
    incoming_df = batch_df.select(*existing_df.columns)
    warehouse.append(
        RESPONSES,
        incoming_df if existing_df.isEmpty() else incoming_df.exceptAll(existing_df),
    )

    # A range predicate keeps the payload out of the join key, so the key matches the bucket column.
    bucketed_df = warehouse.read(TOKEN_RESPONSES)
    payload = struct(*bucketed_df.drop("token").columns)
    existing_df = bucketed_df.select(
        col("token").alias("known_token"), payload.alias("known")
    )
    join_condition = (col("token") == col("known_token")) & payload.between(
        existing_df.known, existing_df.known
    )
    responses = enrich.distinct_responses(batch_df).repartition(
        warehouse.buckets, "token"
    )
    warehouse.append(
        TOKEN_RESPONSES, responses.join(existing_df, join_condition, "left_anti")
    )


def load_delivery(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> None:
    """Load a batch's log and responses, and point the two order views at its order tables."""
    log, gateway = read_payments_with_load_time(spark, data_dir)
    for table in _ORDER_TABLES:
        warehouse.link(table, data_dir)
    add_responses(warehouse, gateway)
    add_transactions(warehouse, log)


def rebuild_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    changes_dir: str | None = None,
    buckets: int | None = None,
    database: str = "tillwatch",
) -> DataFrame:
    """Compact a warehouse into a new directory, optionally applying the change feed.

    Every load adds a file to each bucket and leaves stale spans. The compacted copy has one sorted
    file for each of its ``buckets`` and one span per order. Applying ``transaction_changes`` from
    ``changes_dir`` moves rows to their new date partitions, and an order that loses its first row
    starts later. Do not reload old batches afterwards: they would restore the removed rows.

    The source warehouse is not modified, and an interrupted rebuild is safe to retry. The next load
    links the order tables. Returns the new warehouse's ``inventory``.
    """
    target_dir = f"{output_dir}/warehouse"
    if Folder(spark, target_dir).uri() == Folder(spark, warehouse_dir).uri():
        raise ValueError("a warehouse cannot be rebuilt in its own folder")
    log, gateway = read_payments_with_load_time(spark, warehouse_dir)
    if changes_dir:
        log = apply_change_feed(
            log, read_table(spark, changes_dir, schemas.TRANSACTION_CHANGES)
        )
    warehouse = Warehouse(spark, target_dir, database, buckets)
    add_responses(warehouse, gateway)
    add_transactions(warehouse, log)
    return warehouse.inventory()


def audit_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    database: str = "tillwatch",
) -> DataFrame:
    """Validate a warehouse's partitions, index and buckets against its full log and gateway report.

    The warehouse is not modified. The ``audit_warehouse_layout`` results overwrite the
    ``warehouse_faults`` table, and any fault raises an error. Retrying an interrupted load clears
    the faults it caused; a rebuild fixes the rest, except duplicate ids. Returns the warehouse's
    ``inventory`` if the audit passes.
    """
    if not Folder(spark, warehouse_dir).contains(f"{LOG}.parquet"):
        raise MissingTableError(f"{warehouse_dir} holds no warehouse")
    warehouse = Warehouse(spark, warehouse_dir, database)
    tables = map(warehouse.read, (LOG, ORDER_SPANS, RESPONSES, TOKEN_RESPONSES))
    faults = StoredTable(spark, f"{output_dir}/warehouse_faults")
    faults.replace(audit_warehouse_layout(*tables), "audit")
    if counts := sorted(faults.read().groupBy("fault").count().collect()):
        summary = ", ".join(f"{count} {fault}" for fault, count in counts)
        raise InconsistentWarehouseError(
            f"the warehouse has {summary}; see {faults.path}"
        )
    return warehouse.inventory()


def publish_reports(
    spark: SparkSession,
    transactions: str,
    gateway: str,
    orders: str,
    recurring: str,
    output_dir: str,
    as_of: dt.date | None = None,
    spans: str | None = None,
) -> DataFrame:
    """Save the daily report and deep dive for yesterday, built from four catalog tables or views.

    Returns every saved measure with its four periods. A rerun overwrites only that date. ``as_of``
    defaults to today in the business time zone, and ``spans`` names the log's order index table.
    """
    as_of = as_of or periods.business_today()
    shop = read_shop_from_catalog(spark, transactions, gateway, orders, recurring)
    order_index = (
        read_catalog_table(spark, spans, schemas.ORDER_SPANS) if spans else None
    )
    yesterday = periods.report_date(as_of)
    saved_reports = {}
    for name, report in build_both_reports(shop, as_of, order_index).items():
        path = f"{output_dir}/{_REPORT_DIRS[name]}"
        write_report_json(report, path, yesterday)
        saved_reports[name] = read_report_json(spark, path, yesterday, report.schema)
    return pivot_by_period(saved_reports).orderBy("report", "measure")


def run_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: dt.date | None = None,
    database: str = "tillwatch",
    buckets: int | None = None,
) -> DataFrame:
    """Load a batch into the warehouse, then publish both reports from the full warehouse."""
    warehouse = Warehouse(spark, f"{output_dir}/warehouse", database, buckets)
    load_delivery(spark, data_dir, warehouse)
    table_names = map(
        warehouse.name, (LOG, TOKEN_RESPONSES, *(table.name for table in _ORDER_TABLES))
    )
    return publish_reports(
        spark, *table_names, output_dir, as_of, warehouse.name(ORDER_SPANS)
    )
