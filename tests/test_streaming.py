"""Test that streaming results match batch results regardless of batch boundaries or restarts."""

import random

import pytest
from pyspark.sql.functions import col

from tests.build import add_file, parse_timestamp, txn, write_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.conftest import settings
from tests.faults import stop_after_write
from tests.odd_shop import generate_edge_case_tables
from tillwatch.operators.enrich import CLASSIFIED_COLUMNS, classify
from tillwatch.operators.hot_groups import HOT_GROUP_ROWS_CONF
from tillwatch.operators.outcomes import contributions, aggregate_contributions
from tillwatch.operators.staging import is_purchase, build_order_window
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import read_shop
from tillwatch.streaming import (
    auth_state,
    change_totals,
    gateway_match,
    hourly_success,
    runner,
    sessions,
    traffic_lights,
    unrecovered_failures,
)
from tillwatch.streaming.runner import TriggerConfig

LOG = "payment_transactions"
GATEWAY = "gateway_report"
CHANGES = "transaction_changes"
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.mark.parametrize(
    ("job", "feed", "name", "stop_at"),
    [
        (hourly_success, LOG, "stream_hourly_success", "hours"),
        (traffic_lights, LOG, "stream_traffic_lights", "counts"),
        (traffic_lights, LOG, "stream_traffic_lights", "outcomes"),
        (auth_state, LOG, "stream_try_auth_state", "states"),
        (sessions, LOG, "stream_payment_sessions", "sessions"),
        (unrecovered_failures, LOG, "stream_unrecovered_failures", "alerts"),
        (change_totals, CHANGES, "stream_change_totals", "totals"),
        (change_totals, CHANGES, "stream_change_totals", "transactions"),
    ],
)
@pytest.mark.usefixtures("sliced", "large_tables")
def test_out_of_order_batches_with_restart(
    spark, odd_dir, tmp_path, out, job, feed, name, stop_at
):
    tables = generate_edge_case_tables()
    data_dir = write_tables(tmp_path / "in", **tables | {feed: tables[feed][0::3]})
    add_file(data_dir, feed, tables[feed][1::3])
    with stop_after_write(stop_at, "batch-1"):
        job.run(spark, data_dir, out, ONE_FILE_PER_BATCH)
    add_file(data_dir, feed, tables[feed][2::3])
    assert_matches_sql(job.run(spark, data_dir, out, ONE_FILE_PER_BATCH), odd_dir, name)


def test_gateway_match_handles_out_of_order_files_and_restart(
    spark, large_tables, tmp_path, out
):
    tables = generate_edge_case_tables()
    data_dir = str(tmp_path / "in")
    for offset in range(3):
        add_file(data_dir, LOG, tables[LOG][offset::3])
        add_file(data_dir, GATEWAY, tables[GATEWAY][2 - offset :: 3])
    with stop_after_write("unanswered", "batch-1"):
        gateway_match.run(spark, data_dir, out, ONE_FILE_PER_BATCH)
    matched_df = gateway_match.run(spark, data_dir, out, ONE_FILE_PER_BATCH)
    assert_matches_sql(matched_df, data_dir, "stream_gateway_match")


def test_gateway_match_resumes_after_tokens_become_hot_keys(
    spark, sliced, tmp_path, out
):
    tables = generate_edge_case_tables()
    skew_specs = (
        (LOG, "busy-log", "busy-gateway"),
        (GATEWAY, "busy-gateway", "busy-log"),
    )
    for table, hot_token, rare_token in skew_specs:
        for i, row in enumerate(tables[table][:400]):
            row["token"] = rare_token if i < 10 else hot_token

    data_dir = str(tmp_path / "in")
    for batch_slice in (slice(395, None), slice(395)):
        for table in (LOG, GATEWAY):
            add_file(data_dir, table, tables[table][batch_slice])
        matched_df = gateway_match.run(spark, data_dir, out)
        assert_matches_sql(matched_df, data_dir, "stream_gateway_match")


def test_append_batch_compacts_directories_and_is_idempotent(spark, out, monkeypatch):
    monkeypatch.setattr(runner, "_FOLDERS_PER_MERGE", 2)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        stored_df = runner.append_batch(
            spark.range(batch_id, batch_id + 1), batch_id, out, "id"
        )
        assert sorted(row.id for row in stored_df.collect()) == list(
            range(batch_id + 1)
        )
    batch_dirs = {file.split("/")[-3] for file in stored_df.inputFiles()}
    assert batch_dirs == {"batches-0-to-3", "batches-4-to-5", "batches-6-to-6"}


def test_late_row_merges_sessions_and_retracts_alert(spark, tmp_path, out):
    initial_txns = [
        txn("failed", 1, "10:00", 0, 30, "Visa", False),
        txn("later", 1, "10:40", 0, 30),
    ]
    data_dir = write_tables(tmp_path / "in", payment_transactions=initial_txns)
    assert sessions.run(spark, data_dir, out).count() == 2
    assert unrecovered_failures.run(spark, data_dir, out).count() == 1

    add_file(data_dir, LOG, [txn("between", 1, "10:20", 0, 30)])
    assert sessions.run(spark, data_dir, out).collect() == [
        (1, parse_timestamp("10:00"), parse_timestamp("10:40"), 3, 2, 60)
    ]
    assert unrecovered_failures.run(spark, data_dir, out).isEmpty()


def test_candidate_filter_preserves_outcomes_with_late_data(spark, sliced, tmp_path):
    rng, log = random.Random(8), []
    txn_times = [None, *(f"10:{minute:02d}" for minute in range(0, 60, 7))]
    for i in range(40_000):
        order_id = max(rng.randrange(-200, 1200), 0)
        amount = rng.randrange(5, 60)
        txn_type, method = [(0, "Visa"), (0, "PayPal"), (7, "PayPal")][order_id % 3]
        is_successful = rng.random() < 0.04
        log.append(
            txn(
                f"t{i}",
                order_id,
                rng.choice(txn_times),
                txn_type,
                amount,
                method,
                is_successful,
            )
        )
    for i, txn_type in enumerate([0, 7] * 1200):
        txn_time = rng.choice(["09:45", "10:00"])
        amount = rng.randrange(5, 62)
        log.append(
            txn(
                f"late{i}",
                i // 2,
                txn_time,
                txn_type,
                amount,
                "ApplePay",
                txn_type == 0,
            )
        )

    shop = read_shop(spark, write_tables(tmp_path, payment_transactions=log))
    classified_df = materialize(
        classify(shop.log, shop.gateway).select(*CLASSIFIED_COLUMNS, "method_no")
    )
    window = build_order_window(shop.log)
    is_late = col("txn_id").startswith("late")
    candidates_df = traffic_lights.filter_outcome_candidates(
        classified_df.filter(~is_late)
    )
    with settings(spark, {HOT_GROUP_ROWS_CONF: 10**9}):
        unsliced_df = traffic_lights.filter_outcome_candidates(
            classified_df.filter(~is_late)
        )
    assert_same_rows(
        candidates_df.select("txn_id").collect(), unsliced_df.select("txn_id").collect()
    )
    pruned_df = materialize(candidates_df.union(classified_df.filter(is_late)))

    def collect_outcomes(df):
        return aggregate_contributions(
            contributions(df, window, is_purchase()), "order_id"
        ).collect()

    assert pruned_df.count() < 0.6 * len(log)
    assert_same_rows(collect_outcomes(pruned_df), collect_outcomes(classified_df))
