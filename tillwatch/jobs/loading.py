"""Load raw feeds into clean tables and quarantine invalid records.

The clean tables are partitioned by date, and each load is merged into the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, to_date, when
from pyspark.sql.types import StructType

from tillwatch.analysis.sketches import daily_order_sketches, merge_order_sketches
from tillwatch.functions.columns import MONEY_TOTAL, first_matching_label, alias_columns
from tillwatch.operators import gateway_export
from tillwatch.sources.partitioned import (
    merge_partitions,
    read_partitions,
    replace_by_keys,
)
from tillwatch.sources.quarantine import write_quarantine, read_quarantine
from tillwatch.sources.schemas import (
    GATEWAY_EXPORT,
    GATEWAY_REPORT,
    REPORTED_LOG,
    TRANSACTIONS,
)
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import read_table, scan_transactions

LOADED = "loaded"

# Maps each verdict to the column that triggers it when null, most severe first.
_REQUIRED_COLUMNS = {
    "no_order": "order_id",
    "no_time": "txn_time",
    "no_type": "txn_type",
    "no_amount": "amount",
}


def load_transaction_log(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Load the payment log by date and quarantine rows missing an order, time, type or amount.

    Returns control totals per verdict and date, computed from the stored data.
    """
    null_checks = {
        verdict: isnull(column) for verdict, column in _REQUIRED_COLUMNS.items()
    }
    log = read_table(spark, data_dir, TRANSACTIONS).withColumns(
        {
            "txn_date": to_date("txn_time"),
            "verdict": first_matching_label(null_checks, otherwise=LOADED),
        }
    )
    is_valid = col("verdict") == LOADED
    valid_df = log.filter(is_valid).drop("verdict")
    loaded = merge_partitions(
        valid_df, f"{output_dir}/transactions", "txn_date", replace_by_keys("txn_id")
    )
    quarantined = write_quarantine(
        log.filter(~is_valid), log.select("txn_id"), output_dir, "transactions"
    )
    stored = loaded.withColumn("verdict", lit(LOADED)).unionByName(quarantined)
    return stored.groupBy("verdict", "txn_date").agg(
        *alias_columns(
            txn_count=count("*"), total_amount=F.sum("amount").cast(MONEY_TOTAL)
        )
    )


def read_loaded_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all rows stored by ``load_transaction_log``, with ``txn_date`` for partition pruning.

    Includes quarantined rows, since a row missing a time or order can still affect an outcome.
    """
    schema = StructType([*TRANSACTIONS.schema, *REPORTED_LOG.optional])
    valid_df = read_partitions(spark, f"{output_dir}/transactions", schema)
    return valid_df.unionByName(
        read_quarantine(spark, output_dir, "transactions").drop("verdict")
    )


def load_gateway_export(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Load the raw gateway export as responses and quarantine invalid lines.

    Returns the verdict and parsed fields for every line.
    """
    export = read_table(spark, data_dir, GATEWAY_EXPORT)
    is_valid = col("verdict") == gateway_export.OK
    parsed = gateway_export.parse_export(export)
    lines = materialize(parsed.withColumn("raw_line", when(~is_valid, col("raw_line"))))

    load_date = to_date("loaded_at").alias("load_date")
    responses = lines.filter(is_valid).select(
        *GATEWAY_REPORT.schema.names, "line_id", load_date
    )
    merge_fn = replace_by_keys("loaded_at", "line_id")
    merge_partitions(
        responses, f"{output_dir}/exported_responses", "load_date", merge_fn
    )
    invalid_df = lines.filter(~is_valid).select(*export.columns, "verdict")
    write_quarantine(invalid_df, export.select("line_id"), output_dir, "gateway_export")
    return lines.select("line_id", "verdict", *gateway_export.JSON_KEY_BY_COLUMN)


def store_order_sketches(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Store daily sketches for estimating distinct active orders over any date range."""
    sketches = materialize(daily_order_sketches(scan_transactions(spark, data_dir)))
    path = f"{output_dir}/order_sketches"
    return merge_partitions(
        sketches, path, "txn_date", merge_order_sketches, many_small=True
    )
