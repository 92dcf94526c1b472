"""Apply the transaction log's CDC feed, which may contain duplicate and out-of-order events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from tillwatch.functions.columns import alias_columns
from tillwatch.operators.keyed import keep_highest
from tillwatch.operators.sliced_window import SlicedWindow, lead_value, sum_before
from tillwatch.sources.schemas import TRANSACTION_FIELDS

_INSERT, _UPDATE, _DELETE = "I", "U", "D"


def log_entries(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert log rows to CDC entries. A null ``last_change_id`` sorts them before all changes."""
    cdc_cols = alias_columns(
        last_change_id=lit(None).cast("bigint"), is_deleted=lit(False)
    )
    return log.select("txn_id", *TRANSACTION_FIELDS, *cdc_cols, *extra_cols)


def change_entries(changes: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert inserts, updates and deletes to the ``log_entries`` schema; ignore other operations.

    Deletes are kept as tombstones so that an older, late-arriving change cannot restore the row.
    """
    cdc_cols = alias_columns(
        last_change_id=col("change_id"), is_deleted=col("op") == _DELETE
    )
    valid_changes = changes.filter(col("op").isin(_INSERT, _UPDATE, _DELETE))
    return valid_changes.select("txn_id", *TRANSACTION_FIELDS, *cdc_cols, *extra_cols)


def drop_tombstones(entries: DataFrame) -> DataFrame:
    """Filter out deleted entries and drop the ``is_deleted`` column."""
    return entries.filter(~col("is_deleted")).drop("is_deleted")


def apply_change_feed(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each transaction's latest change by ID, using ``changed_at`` as its ``loaded_at``."""
    entries = change_entries(changes, "changed_at").withColumnRenamed(
        "changed_at", "loaded_at"
    )
    upserts = drop_tombstones(keep_highest(entries, ["txn_id"], col("last_change_id")))
    unchanged = log.join(entries.select("txn_id").distinct(), "txn_id", "left_anti")
    return unchanged.unionByName(upserts.drop("last_change_id"))


def build_version_history(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 transaction history with version numbers and validity intervals."""
    originals = log_entries(log, "loaded_at").withColumnRenamed(
        "loaded_at", "valid_from"
    )
    revisions = change_entries(changes, "changed_at").withColumnRenamed(
        "changed_at", "valid_from"
    )
    # The log has one row per transaction, so only the change feed can introduce skew.
    window = SlicedWindow(revisions, ["txn_id"], ["last_change_id"])
    entries = window.annotate(
        originals.unionByName(revisions.distinct()),
        earlier_versions=sum_before((~col("is_deleted")).cast("int")),
        valid_to=lead_value(col("valid_from")),
    )
    return drop_tombstones(entries).select(
        "txn_id",
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        *TRANSACTION_FIELDS,
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )
