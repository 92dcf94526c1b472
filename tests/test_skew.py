"""Test that skew-handling operators return exact results and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    floor,
    lit,
    localtimestamp,
    md5,
    spark_partition_id,
    translate,
    when,
)

from tests.build import response, txn, write_tables
from tests.compare import assert_same_rows
from tests.conftest import settings
from tillwatch.models import message_families
from tillwatch.operators import sliced_window, staging
from tillwatch.operators.components import connected_components
from tillwatch.operators.enrich import classified_transactions, join_gateway
from tillwatch.operators.hot_groups import HOT_GROUP_ROWS_CONF
from tillwatch.operators.keyed import look_up
from tillwatch.operators.narrowing import semi_join_on_keys, prefilter_by_keys
from tillwatch.operators.sliced_window import SlicedWindow
from tillwatch.sources.tables import read_payments
from tillwatch.streaming.gateway_match import match_responses

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
NO_AQE_CONF = FORCE_SHUFFLE_CONF | {"spark.sql.adaptive.enabled": False}


def largest_task_share(df) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(entry["counts"].as_py() for entry in partition_ids.value_counts()) / len(
        partition_ids
    )


def create_skewed_df(spark, hot_key, num_rows=300_000):
    """Create a DataFrame with ``hot_key`` in a third of its rows and a constant ``time`` column."""
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    return spark.range(num_rows, numPartitions=16).withColumns(
        {"key": key, "time": lit(0)}
    )


@pytest.mark.parametrize("hot_group_rows", [5, 10**6])
def test_window_functions_match_brute_force_results(spark, hot_group_rows):
    rng = random.Random(3)
    data = [
        (
            rng.choice([1, 1, 1, None, 2, row_id]),
            rng.choice([None, *range(20)]),
            row_id,
            value,
        )
        for row_id in range(10, 900)
        for value in [rng.choice([None, None, *range(row_id)[-3:]])]
    ]
    df = spark.createDataFrame(data, "key int, time int, id int, value int")
    value = col("value")
    with settings(spark, {HOT_GROUP_ROWS_CONF: hot_group_rows}):
        window = SlicedWindow(df, ["key"], ["time", "id"])
    annotated_df = window.annotate(
        df,
        least=sliced_window.group_min(value),
        most=sliced_window.group_max(value),
        total=sliced_window.group_sum(value),
        first=sliced_window.group_first(value),
        most_before=sliced_window.max_before(value),
        total_before=sliced_window.sum_before(value),
        previous=sliced_window.lag_value(value),
        following=sliced_window.lead_value(value),
        least_after=sliced_window.min_after(value),
    )

    expected = []
    for key in {row[0] for row in data}:
        group = sorted(
            (r for r in data if r[0] == key), key=lambda r: (r[1] is not None, *r[1:3])
        )
        padded = [None, *(row[3] for row in group), None]
        non_null = [v for v in padded if v is not None]
        group_aggs = (
            (min(non_null), max(non_null), sum(non_null), non_null[0])
            if non_null
            else (None,) * 4
        )
        for index, row in enumerate(group, 1):
            preceding = [v for v in padded[:index] if v is not None]
            preceding_aggs = (max(preceding, default=None), sum(preceding))
            following_min = min(
                (v for v in padded[index + 1 :] if v is not None), default=None
            )
            relative_values = (padded[index - 1], padded[index + 1], following_min)
            expected.append((*row, *group_aggs, *preceding_aggs, *relative_values))
    assert (sliced_window.SLICE_COLUMN in annotated_df.columns) == (hot_group_rows == 5)
    assert_same_rows(annotated_df.drop(sliced_window.SLICE_COLUMN).collect(), expected)


def test_skipping_ties_excludes_tied_rows_from_running_sum(spark, sliced):
    df = spark.range(600).select(
        lit(1).alias("key"), floor(col("id") / 3).alias("time")
    )
    preceding_count = sliced_window.sum_before(lit(1)).skipping_ties()
    annotated_df = SlicedWindow(df, ["key"], ["time"]).annotate(
        df, earlier=preceding_count
    )
    assert all(row.earlier == 3 * row.time for row in annotated_df.collect())


@pytest.mark.parametrize("hot_key", [0, None])
def test_sliced_window_distributes_hot_key(spark, hot_key):
    df = create_skewed_df(spark, hot_key)
    with settings(spark, FORCE_SHUFFLE_CONF):
        window = SlicedWindow(df, ["key"], ["time", "id"])
        numbered_df = window.annotate(df, earlier=sliced_window.sum_before(lit(1)))
        joined_df = window.attach(
            numbered_df, spark.range(1000).select(col("id").alias("key"), lit("x"))
        )
        assert largest_task_share(joined_df) < 0.22


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_distributes_hot_key(spark, hot_key):
    lookup_df = spark.range(300_000).groupBy(col("id").alias("key")).count()
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert (
            largest_task_share(
                look_up(create_skewed_df(spark, hot_key), lookup_df, "key", "id")
            )
            < 0.22
        )


def test_gateway_join_salts_token_skewed_on_both_sides_without_aqe(spark):
    token = col("key").cast("string").alias("token")
    txns_df = create_skewed_df(spark, 0).select(
        col("id").alias("txn_id"), token, lit("").alias("ec_type")
    )
    responses_df = create_skewed_df(spark, 0).groupBy(token).count()
    with settings(spark, NO_AQE_CONF):
        joined_df = join_gateway(txns_df, responses_df)
        assert largest_task_share(joined_df) < 0.22
        match_counts = joined_df.groupBy("count").agg(count("*")).collect()
    assert dict(match_counts) == {1: 200_000, 100_000: 100_000}


def test_subscription_mark_join_distributes_hot_order(spark):
    txns_df = create_skewed_df(spark, 0).toDF("txn_id", "order_id", "txn_time")
    orders_df = spark.range(10).select(
        col("id").alias("order_id"), lit(10).alias("site_part")
    )
    with settings(spark, NO_AQE_CONF):
        joined_df = staging.join_subscription_mark(
            txns_df, staging.build_order_window(txns_df), orders_df
        )
        assert largest_task_share(joined_df) < 0.22
        assert joined_df.dropna(subset="mark").count() == 100_006


@pytest.mark.parametrize("hot_key", [0, None])
def test_semi_join_distributes_hot_key_and_keeps_all_matches(spark, hot_key):
    df = create_skewed_df(spark, hot_key)
    with settings(spark, NO_AQE_CONF):
        matched_df = semi_join_on_keys(
            df, df.filter("id % 3 < 2").select("key"), spread_by="id"
        )
        assert largest_task_share(matched_df) < 0.22
        assert matched_df.count() == 200_000


@pytest.mark.parametrize("every", [50, 500])
def test_prefilter_keeps_all_matches_and_drops_unmatched_rows(
    spark, large_tables, every
):
    token = when(col("id") > 0, md5(col("id").cast("string")))
    df = spark.range(100_000).withColumn("token", token)
    is_match = col("id") % every == 0
    filtered_df = prefilter_by_keys(df, df.filter(is_match).select("token"))
    assert dict(filtered_df.groupBy(is_match).count().collect()) == {
        True: 100_000 // every
    }
    assert prefilter_by_keys(df, df.filter("false").select("token")).isEmpty()


def test_clustering_distributes_word_shared_by_all_messages(spark, monkeypatch):
    task_shares = []

    def track_skew(join_fn):
        def join_and_measure(*args, **kwargs):
            joined_df = join_fn(*args, **kwargs)
            task_shares.append(largest_task_share(joined_df))
            return joined_df

        return join_and_measure

    for name in ("look_up", "look_up_skewed"):
        monkeypatch.setattr(
            message_families, name, track_skew(getattr(message_families, name))
        )
    # The decline messages are synthetic.
    unique_word = translate(col("id").cast("string"), "0123456789", "abcdefghij")
    gateway_df = spark.range(4_000).select(
        concat(lit("declined x"), unique_word).alias("message"),
        lit("False").alias("gateway_succeeded"),
        localtimestamp().alias("loaded_at"),
    )
    with settings(spark, NO_AQE_CONF | {HOT_GROUP_ROWS_CONF: 500}):
        clusters_df = message_families.decline_message_clusters(
            gateway_df, min_similarity=0.001
        )
        assert clusters_df.select("family").distinct().count() == 1
    assert len(task_shares) == 4 and max(task_shares) < 0.3


def test_gateway_match_distributes_hot_token_in_micro_batch(spark):
    ingestion_cols = {
        "loaded_at": expr("TIMESTAMP_NTZ '2024-04-12'"),
        "is_new": lit(True),
    }
    txns_df = create_skewed_df(spark, 0).toDF("txn_id", "token", "is_successful")
    txns_df = txns_df.withColumns(ingestion_cols | {"is_successful": lit(False)})
    responses_df = (
        spark.range(1)
        .toDF("token")
        .withColumns(ingestion_cols | {"verdict": lit(True)})
    )
    with settings(spark, NO_AQE_CONF):
        matched_df = match_responses(txns_df, responses_df)
        assert largest_task_share(matched_df) < 0.22
        assert matched_df.filter("succeeded").count() == 100_000


def test_duplicate_responses_are_preserved_and_distributed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        payment_transactions=[txn("t", 1, "10:00", 0, 5)],
        gateway_report=[response("t", "True")] * 400_001,
    )
    classified_df = classified_transactions(*read_payments(spark, data_dir))
    assert classified_df.count() == 400_001
    assert largest_task_share(classified_df) < 0.3


def test_connected_components_of_long_chain_star_and_pair(spark, sliced):
    chain = list(range(100, 400))
    random.Random(5).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (2, 1),
        (1, 2),
        (7, 7),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    components = {100: chain, 500: [*range(500, 700), 999], 1: [1, 2]}
    assert_same_rows(
        actual,
        [(node, min_node) for min_node, nodes in components.items() for node in nodes],
    )
