"""Apply late-arriving corrections, recompute all historical grades and report the differences."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, to_date, when

from tillwatch.functions.columns import first_matching_label
from tillwatch.functions.times import time_bucket
from tillwatch.jobs import loading, upkeep
from tillwatch.operators import change_feed, enrich
from tillwatch.operators.counts import daily_counts, daily_rates, grade_daily_rates
from tillwatch.operators.outcomes import order_funnels
from tillwatch.sources.partitioned import upsert_partitions
from tillwatch.sources.schemas import TRANSACTIONS
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import ShopTables, read_shop, read_table

_GRADE_KEY = ["first_date", "funnel", "metric"]
_COMPARED_COLUMNS = ("attempts", "rate", "baseline", "status")


def run_corrections(
    spark: SparkSession, data_dir: str, output_dir: str, deliveries: int = 2
) -> DataFrame:
    """Compare historical grades before and after applying the change feed and gateway export.

    The raw log is stored alongside its corrected copy, and every step merges by key, so the job
    produces the same tables when rerun, restarted after an interruption or run incrementally.
    """
    shop = read_shop(spark, data_dir)
    log = read_table(spark, data_dir, TRANSACTIONS)
    for batch_filter in _split_by_arrival(log, deliveries):
        batch = log.filter(batch_filter).withColumn("txn_date", to_date("txn_time"))
        path = f"{output_dir}/delivered_transactions"
        raw_log = upsert_partitions(batch, path, "txn_date", "txn_id")
    old_grades = _store_grades(
        shop._replace(log=raw_log), f"{output_dir}/uncorrected_grades"
    )

    current_table = StoredTable(spark, f"{output_dir}/current_transactions", ["txn_id"])
    current_table.upsert(change_feed.log_entries(log), col("last_change_id"), "log")
    corrected_shop = shop._replace(
        log=upkeep.merge_transaction_changes(spark, data_dir, output_dir),
        gateway=upkeep.upsert_gateway_report(spark, data_dir, output_dir),
    )
    loading.load_gateway_export(spark, data_dir, output_dir)
    new_grades = _store_grades(corrected_shop, f"{output_dir}/grades")

    comparison_table = StoredTable(spark, f"{output_dir}/grade_changes")
    comparison_table.replace(compare_grades(old_grades, new_grades), "comparison")
    return comparison_table.read()


def _split_by_arrival(log: DataFrame, num_batches: int) -> list[Column]:
    """Return filters that split the log into consecutive, similarly sized ``loaded_at`` ranges."""
    minute = time_bucket(col("loaded_at"), 1)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    arrivals = log.select(minute.alias("minute"))
    boundaries = (
        arrivals.approxQuantile("minute", probabilities, 0.01) if probabilities else []
    )
    batch_id = sum(
        (when(minute > boundary, 1).otherwise(0) for boundary in boundaries), lit(0)
    )
    return [batch_id == i for i in range(len(boundaries) + 1)]


def _store_grades(shop: ShopTables, path: str) -> DataFrame:
    shop = shop._replace(gateway=enrich.prepare_gateway(shop.gateway))
    grades_table = StoredTable(shop.log.sparkSession, path)
    grades_table.replace(
        grade_daily_rates(daily_rates(daily_counts(order_funnels(shop)))), "grades"
    )
    return grades_table.read()


def compare_grades(old_grades: DataFrame, new_grades: DataFrame) -> DataFrame:
    """Full outer join the old and new daily grades and label each row with its ``change_kind``."""
    grades_by_side = {"old": old_grades, "new": new_grades}
    old_df, new_df = (
        grades.select(*_GRADE_KEY, struct(*_COMPARED_COLUMNS).alias(side))
        for side, grades in grades_by_side.items()
    )
    change_conditions = {
        "added": isnull("old"),
        "removed": isnull("new"),
        "regraded": col("old.status") != col("new.status"),
        "restated": col("old") != col("new"),
    }
    value_columns = (
        col(side)[name].alias(f"{side}_{name}")
        for side in grades_by_side
        for name in _COMPARED_COLUMNS
    )
    return old_df.join(new_df, _GRADE_KEY, "full").select(
        *_GRADE_KEY,
        *value_columns,
        first_matching_label(change_conditions, otherwise="same").alias("change_kind"),
    )
