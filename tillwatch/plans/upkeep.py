"""Load, merge and validate the source tables used by the reports."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analysis import fallbacks, quality
from tillwatch.jobs import corrections, loading, upkeep
from tillwatch.plans.dates import AS_OF
from tillwatch.sources import schemas, tables
from tillwatch.sources.scratch import new_scratch_path


def transaction_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into date partitions, quarantine incomplete rows and return control totals."""
    return loading.load_transaction_log(spark, data_dir, new_scratch_path(spark, "log"))


def gateway_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the gateway's raw JSON export into responses, with a validation result per line."""
    return loading.load_gateway_export(
        spark, data_dir, new_scratch_path(spark, "export")
    )


def gateway_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late and corrected export lines and return the current response per token."""
    return upkeep.upsert_gateway_report(
        spark, data_dir, new_scratch_path(spark, "responses")
    )


def transaction_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction log after merging the change feed's inserts, updates and deletes."""
    return upkeep.merge_transaction_changes(
        spark, data_dir, new_scratch_path(spark, "merge")
    )


def transaction_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each transaction with its validity interval (SCD Type 2)."""
    return upkeep.store_version_history(
        spark, data_dir, new_scratch_path(spark, "versions")
    )


def order_outcomes_refresh(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the order outcomes changed by data loaded since the start of ``as_of``."""
    cutoff = dt.datetime.combine(as_of, dt.time())
    return upkeep.refresh_order_outcomes(
        spark, data_dir, new_scratch_path(spark, "outcomes"), cutoff
    )


def correction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily grades before and after applying the change feed and gateway export."""
    return corrections.run_corrections(
        spark, data_dir, new_scratch_path(spark, "corrections")
    )


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null, distinct and dominant values per column of the report's four input tables."""
    input_tables = (
        schemas.TRANSACTIONS,
        schemas.GATEWAY_REPORT,
        schemas.SHOP_ORDERS,
        schemas.RECURRING_ORDERS,
    )
    return quality.source_quality_profile(
        {
            table.name: tables.read_table(spark, data_dir, table)
            for table in input_tables
        }
    )


def order_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are inconsistent across the transaction log and the two order tables."""
    return quality.order_key_audit(
        tables.scan_transactions(spark, data_dir),
        tables.scan_orders(spark, data_dir),
        tables.scan_recurring_orders(spark, data_dir),
    )


def gateway_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that do not reconcile between the transaction log and the gateway report."""
    return quality.gateway_reconciliation(*tables.read_payments(spark, data_dir))


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving rows changed each day's success rate after the morning run."""
    return quality.late_data_restatement(
        *tables.read_payments_with_load_time(spark, data_dir)
    )


def gateway_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily attempts covered by gateway data versus those relying on fallback rules."""
    return quality.gateway_coverage(*tables.read_payments(spark, data_dir))


def fallback_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stage and order type fallback rules against gateway-labelled rows."""
    log, gateway = tables.read_payments(spark, data_dir)
    return fallbacks.fallback_rule_audit(
        log, gateway, tables.scan_orders(spark, data_dir)
    )
