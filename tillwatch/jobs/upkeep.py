"""Update stored tables with corrections and late-arriving data."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillwatch.operators import change_feed, enrich, gateway_export
from tillwatch.operators.keyed import to_merge_rows, diff_tables
from tillwatch.operators.narrowing import semi_join_on_keys
from tillwatch.operators.orders import build_order_attributes, prefilter_order_tables
from tillwatch.operators.outcomes import OUTCOME_KEY, explode_by_method, order_funnels
from tillwatch.sources import schemas
from tillwatch.sources.scratch import materialize
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import (
    ShopTables,
    read_payments_with_load_time,
    read_table,
    scan_orders,
    scan_recurring_orders,
    scan_transactions,
)

_RESPONSE_FIELDS = (
    "gateway_succeeded",
    "message",
    "gateway_sub_type",
    "gateway_order_type",
)
_WATERMARK_FORMAT = "%Y%m%dT%H%M%S.%f"


class _Progress(NamedTuple):
    """Exclusive load-time watermarks, tracked per feed because one may lag behind the other."""

    log: dt.datetime
    gateway: dt.datetime

    @classmethod
    def from_label(cls, label: str) -> "_Progress":
        """Parse watermarks from a commit label. A single timestamp applies to both feeds."""
        watermarks = [
            dt.datetime.strptime(part, _WATERMARK_FORMAT)
            for part in label.split("-")[1:]
        ]
        return cls(watermarks[0], watermarks[-1])

    def label(self) -> str:
        return "-".join(
            ["before", *(watermark.strftime(_WATERMARK_FORMAT) for watermark in self)]
        )


def upsert_gateway_report(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Upsert the latest response per token from the gateway report and its raw export.

    Ties on load time prefer export lines over report rows, then later lines over earlier ones.
    """
    table = StoredTable(spark, f"{output_dir}/current_responses", ["token"])
    columns = [*schemas.GATEWAY_REPORT.schema.names, "origin"]
    report = read_table(spark, data_dir, schemas.GATEWAY_REPORT)
    export = gateway_export.parse_export(
        read_table(spark, data_dir, schemas.GATEWAY_EXPORT)
    )
    feeds = {
        "report": report.withColumn("line_id", lit(None).cast("bigint")),
        "export": materialize(export.drop("raw_line")),
    }
    for origin, feed in feeds.items():
        candidates = feed.filter(col("token").isNotNull()).withColumn(
            "origin", lit(origin)
        )
        precedence = struct("loaded_at", "line_id", *_RESPONSE_FIELDS)
        table.upsert(candidates.select(*columns, "line_id"), precedence, origin)
    return table.read().select(*columns)


def get_or_create_log_table(
    spark: SparkSession, data_dir: str, path: str
) -> StoredTable:
    """Return the merge target for log changes, initializing it from ``data_dir`` on first use."""
    table = StoredTable(spark, path, ["txn_id"])
    if not table.exists():
        table.replace(
            change_feed.log_entries(scan_transactions(spark, data_dir)), "log"
        )
    return table


def merge_transaction_changes(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Merge the change feed into the stored log, keeping the highest change id per transaction."""
    table = get_or_create_log_table(
        spark, data_dir, f"{output_dir}/current_transactions"
    )
    changes = change_feed.change_entries(
        read_table(spark, data_dir, schemas.TRANSACTION_CHANGES)
    )
    table.upsert(changes, col("last_change_id"), "changes")
    return change_feed.drop_tombstones(table.read())


def store_version_history(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Store every version of every transaction as an audit trail for restated metrics."""
    table = StoredTable(
        spark, f"{output_dir}/transaction_versions", ["txn_id", "version_no"]
    )
    log = read_table(spark, data_dir, schemas.TRANSACTIONS)
    changes = read_table(spark, data_dir, schemas.TRANSACTION_CHANGES)
    table.replace(change_feed.build_version_history(log, changes), "versions")
    return table.read()


def get_outcomes_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the order outcomes table. Its commit label records each feed's watermark."""
    return StoredTable(spark, f"{output_dir}/order_outcomes", OUTCOME_KEY)


def refresh_order_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    cutoff: dt.datetime | None = None,
) -> DataFrame:
    """Incrementally refresh outcomes for orders affected by new rows in any of the four tables.

    Returns the changes. The first run starts with an initial load of the rows that arrived before
    ``cutoff`` (all rows by default). The order tables have no load timestamps, so their changes
    are detected by diffing against a stored snapshot of the order attributes.
    """
    orders = scan_orders(spark, data_dir)
    recurring = scan_recurring_orders(spark, data_dir)
    shop = ShopTables(*read_payments_with_load_time(spark, data_dir), orders, recurring)
    table = get_outcomes_table(spark, output_dir)
    source_watermarks = _Progress(
        _get_high_watermark(shop.log), _get_high_watermark(shop.gateway)
    )
    attributes = build_order_attributes(orders, recurring).withColumn(
        "holds", lit(True)
    )
    attributes_table = StoredTable(
        spark, f"{output_dir}/order_traits", ["order_id", "trait"]
    )
    if not (table.exists() and attributes_table.exists()):
        initial_watermarks = _Progress(
            *(min(cutoff or ts, ts) for ts in source_watermarks)
        )
        initial_shop = shop._replace(
            log=shop.log.filter(_arrived_before(initial_watermarks.log)),
            gateway=shop.gateway.filter(_arrived_before(initial_watermarks.gateway)),
        )
        table.replace(
            explode_by_method(order_funnels(initial_shop)), initial_watermarks.label()
        )
        attributes_table.replace(attributes, "traits")

    prev_watermarks = _Progress.from_label(table.last_label())
    attribute_changes = materialize(
        diff_tables(attributes_table.read(), attributes, attributes_table.keys)
    )
    orders_with_new_rows = _find_affected_orders(shop, prev_watermarks)
    affected_ids = materialize(
        orders_with_new_rows.union(attribute_changes.select("order_id")).distinct()
    )
    history = materialize(
        semi_join_on_keys(enrich.try_candidates(shop.log), affected_ids, "txn_id")
    )
    shop_subset = shop._replace(
        log=history, gateway=enrich.prefilter_responses(history, shop.gateway)
    )
    outcomes = explode_by_method(
        order_funnels(prefilter_order_tables(shop_subset, affected_ids))
    )
    changes = materialize(
        diff_tables(
            semi_join_on_keys(table.read(), affected_ids), outcomes, OUTCOME_KEY
        )
    )

    # Commit outcomes first: until the attributes are committed, a retry detects the same changes.
    attributes_changed = not attribute_changes.isEmpty()
    new_watermarks = _Progress(*map(max, prev_watermarks, source_watermarks))
    if new_watermarks != prev_watermarks or attributes_changed:
        table.merge(to_merge_rows(changes), new_watermarks.label())
    if attributes_changed:
        attributes_table.merge(to_merge_rows(attribute_changes), "traits")
    return changes


def _arrived_before(timestamp: dt.datetime) -> Column:
    return col("loaded_at") < lit(timestamp.isoformat()).cast("timestamp_ntz")


def _get_high_watermark(feed: DataFrame) -> dt.datetime:
    """Return the exclusive upper bound of ``loaded_at``, or the epoch if it has no values."""
    (latest,) = feed.agg(F.max("loaded_at")).first()
    return latest + dt.timedelta(microseconds=1) if latest else dt.datetime(1970, 1, 1)


def _find_affected_orders(shop: ShopTables, watermarks: _Progress) -> DataFrame:
    """Return the ids of orders with a new transaction or a new response to any transaction."""
    log = enrich.try_candidates(shop.log)
    tokens = (
        shop.gateway.filter(~_arrived_before(watermarks.gateway))
        .select("token")
        .dropna()
    )
    txns_with_new_response = semi_join_on_keys(
        log.select("txn_id", "order_id", "token"), tokens, "txn_id"
    )
    new_txns = log.filter(~_arrived_before(watermarks.log))
    return new_txns.select("order_id").union(txns_with_new_response.select("order_id"))
