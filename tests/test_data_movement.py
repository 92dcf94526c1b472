"""Test that updates to large tables shuffle and rewrite little more than the affected rows."""

import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, dayofmonth, lit, md5, nullif, when

from tests.build import response, txn, write_tables
from tests.compare import assert_same_rows
from tests.conftest import settings
from tests.test_query_plans import capture_executed_plans, find_plan_nodes
from tillwatch.operators import enrich, narrowing
from tillwatch.operators.hot_groups import HOT_GROUP_ROWS_CONF
from tillwatch.plans import funnels
from tillwatch.sources import partitioned
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import read_payments

STATIC_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


def get_shuffle_nodes(spark, action) -> list[str]:
    with settings(spark, STATIC_PLAN_CONF):
        return [
            node
            for plan in capture_executed_plans(spark, action)
            for node in find_plan_nodes(plan, "Exchange")
        ]


def width(node: str) -> int:
    return int(re.search(r"Input \[(\d+)\]", node)[1])


def count_shuffled_rows(df) -> int:
    """Count shuffle records written by a DataFrame already collected under ``STATIC_PLAN_CONF``."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_merge_on_read_does_not_shuffle_large_base_table(spark, out):
    def build_rows(count: int, value: int):
        key = when(col("id") > 0, md5(col("id").cast("string")))
        return spark.range(count).select(key.alias("k"), lit(value).alias("v"))

    table = StoredTable(spark, out, ["k"])
    table.upsert(build_rows(600_000, 1).union(build_rows(3_000, 2)), col("v"), "first")
    table.upsert(build_rows(1_000, 3).union(build_rows(5_000, 0)), col("v"), "second")
    with settings(spark, STATIC_PLAN_CONF):
        counts_df = table.read().groupBy("v").count()
        assert dict(counts_df.collect()) == {1: 597_000, 2: 2_000, 3: 1_000}
        assert count_shuffled_rows(counts_df) < 20_000


@pytest.mark.parametrize(("most_words", "most_kept"), [(1, 50_000), (10_000, 6_000)])
def test_prefilter_handles_key_count_above_broadcast_limit(
    spark, monkeypatch, most_words, most_kept
):
    monkeypatch.setattr(narrowing, "MOST_BROADCAST_KEYS", 10)
    monkeypatch.setattr(narrowing, "MOST_SIEVE_WORDS", most_words)
    df = spark.range(50_000).withColumn("key", nullif("id", lit(0)))
    filtered_df = narrowing.prefilter_by_keys(
        df, df.filter("id % 10 = 0").select(col("key").cast("int"))
    )
    assert filtered_df.filter("id % 10 = 0").count() == 5_000
    assert filtered_df.count() <= most_kept


def deliver(spark, path: str, *rows: tuple) -> list[tuple]:
    dated_rows = [
        (key, value, day and dt.date(2024, 4, day)) for key, value, day in rows
    ]
    batch_df = spark.createDataFrame(dated_rows, "k string, v int, day date")
    stored_df = partitioned.upsert_partitions(batch_df, path, "day", "k")
    return stored_df.withColumn("day", dayofmonth("day")).collect()


def test_upsert_rewrites_only_partitions_with_replaced_rows(spark, out):
    unchanged = [("a", 1, 1), ("b", 1, 2)]
    deliver(spark, out, *unchanged, ("moved", 1, 2), (None, 1, 3), ("undated", 1, None))
    first_day_files = set(Path(out).glob("day=2024-04-01/*.parquet"))
    updates = [
        ("late", 2, 1),
        ("moved", 2, 4),
        ("c", 2, 2),
        (None, 2, 3),
        ("undated", 2, None),
    ]
    assert_same_rows(deliver(spark, out, *updates), unchanged + updates)
    assert first_day_files and first_day_files < set(
        Path(out).glob("day=2024-04-01/*.parquet")
    )
    assert_same_rows(deliver(spark, out, *updates), unchanged + updates)


def test_retry_after_interrupted_upsert_does_not_duplicate_rows(spark, out):
    assert deliver(spark, out) == []
    rows = [("a", 1, 1), ("b", 1, 2)]
    deliver(spark, out, *rows)
    # Simulate an interrupted commit by moving one partition back to its temporary task directory.
    task_dir = Path(out, "_temporary/0/task_202404130000000000_0001_m_000000")
    task_dir.mkdir(parents=True)
    Path(out, "day=2024-04-02").rename(task_dir / "day=2024-04-02")
    assert_same_rows(deliver(spark, out, *rows), rows)


@pytest.mark.parametrize(("repeats", "gateway_shuffles"), [(2, 1), (3_000, 2)])
def test_responses_are_shuffled_once_unless_join_key_is_skewed(
    spark, tmp_path, repeats, gateway_shuffles
):
    transactions = [txn(f"t{i}", i, "10:00", 0, 30) for i in range(600)]
    responses = [response(f"t{i}", "False", "Fraud") for i in range(500)]
    data_dir = write_tables(
        tmp_path,
        payment_transactions=[
            *transactions,
            txn("tokenless", 1, "11:00", 0, 5, "PayPal") | {"token": None},
        ],
        gateway_report=[
            *responses,
            response(None, "False"),
            *[response("t0", "True")] * repeats,
        ],
    )
    transactions, gateway_df = read_payments(spark, data_dir)
    with settings(spark, {HOT_GROUP_ROWS_CONF: 500}):
        classified_df = enrich.classify(
            transactions, enrich.prepare_gateway(gateway_df), hot=[]
        )
    shuffles = get_shuffle_nodes(spark, classified_df.collect)
    assert sum("response#" in node for node in shuffles) == gateway_shuffles
    assert_same_rows(
        classified_df.collect(), enrich.classify(transactions, gateway_df).collect()
    )


def test_columns_are_packed_before_shuffle_by_order_id(spark, odd_dir):
    shuffles = get_shuffle_nodes(
        spark, lambda: funnels.order_outcomes(spark, odd_dir).collect()
    )
    assert (
        max(width(node) for node in shuffles if "hashpartitioning(order_id" in node)
        == 5
    )
