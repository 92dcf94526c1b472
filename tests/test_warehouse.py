"""Test that partitioned, bucketed and catalog tables preserve results and cut I/O and shuffles."""

import datetime as dt
import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, localtimestamp

from tests.build import AS_OF, YESTERDAY, parse_timestamp, response, txn, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.conftest import (
    NO_BROADCAST_CONF,
    RUNTIME_FILTER_CONF,
    LOW_SKEW_THRESHOLD_CONF,
    settings,
)
from tests.odd_shop import generate_edge_case_tables
from tests.test_query_plans import (
    capture_executed_plans,
    find_plan_nodes,
    find_table_scans,
)
from tests.test_skew import NO_AQE_CONF, create_skewed_df, largest_task_share
from tillwatch.jobs import loading, reporting, warehousing
from tillwatch.operators import enrich
from tillwatch.operators.both_reports import build_both_reports, pivot_by_period
from tillwatch.operators.daily_report import daily_funnel_report
from tillwatch.operators.deep_dive import try_deep_dive
from tillwatch.operators.periods import period_bounds
from tillwatch.plans.catalog import get_queries
from tillwatch.session import RUNTIME_FILTER
from tillwatch.sources import schemas, tables
from tillwatch.sources.warehouse import (
    LOG,
    ORDER_SPANS,
    RESPONSES,
    TOKEN_RESPONSES,
    Warehouse,
    read_order_index,
)

INPUT_TABLES = (LOG, TOKEN_RESPONSES, "shop_orders", "recurring_orders")
NO_RUNTIME_FILTER_CONF = NO_AQE_CONF | {f"{RUNTIME_FILTER}.enabled": False}


def generate_unique_name() -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Load the edge-case tables in two overlapping deliveries, each simulating a new session."""
    base_dir = tmp_path_factory.mktemp("warehouse")
    source_tables = generate_edge_case_tables()
    delivery_filters = {
        4: lambda ts: ts >= parse_timestamp("04-05 00:00"),
        16: lambda ts: ts < parse_timestamp("04-11 00:00"),
    }
    for num_buckets, is_delivered in delivery_filters.items():
        feeds = {
            name: [row for row in source_tables[name] if is_delivered(row["loaded_at"])]
            for name in (LOG, RESPONSES)
        }
        target = Warehouse(
            spark,
            str(base_dir / "the shop's tables"),
            generate_unique_name(),
            num_buckets,
        )
        delivery_dir = write_tables(
            base_dir / f"in{num_buckets}", **source_tables | feeds
        )
        warehousing.load_delivery(spark, delivery_dir, target)
    return target


def collect_scan_metrics(df: DataFrame, metric: str) -> list[int]:
    """Execute ``df`` and return the value of ``metric`` for each scan node."""
    with settings(df.sparkSession, NO_AQE_CONF):
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return [scans.apply(i).metrics().apply(metric).value() for i in range(scans.size())]


def test_overlapping_deliveries_store_each_row_once(spark, odd_dir, warehouse):
    for name, source_df in zip(
        (LOG, RESPONSES), tables.read_payments_with_load_time(spark, odd_dir)
    ):
        stored_df = warehouse.read(name).select(*source_df.columns)
        assert_same_rows(stored_df.collect(), source_df.collect())
    log = warehouse.read(LOG)
    assert log.filter("NOT txn_date <=> to_date(txn_time)").isEmpty()
    assert not log.filter("txn_date IS NULL").isEmpty()
    token_responses = warehouse.read(TOKEN_RESPONSES)
    assert (
        warehouse.buckets == 4
        and token_responses.count() == token_responses.distinct().count()
    )


@pytest.mark.parametrize(
    ("gateway", "spans"),
    [(TOKEN_RESPONSES, ORDER_SPANS), (RESPONSES, None)],
    ids=["index", "none"],
)
def test_report_is_independent_of_table_layout(
    spark, odd_dir, warehouse, out, gateway, spans
):
    table_names = map(warehouse.name, (LOG, gateway, *INPUT_TABLES[2:]))
    with settings(
        spark, NO_BROADCAST_CONF | RUNTIME_FILTER_CONF | LOW_SKEW_THRESHOLD_CONF
    ):
        index_table = spans and warehouse.name(spans)
        report_df = warehousing.publish_reports(
            spark, *table_names, out, AS_OF, index_table
        )
    assert_matches_sql(report_df, odd_dir, "warehouse_report_run")


def test_purchase_candidates_scan_only_report_partitions(spark, odd_dir, warehouse):
    log = tables.scan_transactions(spark, f"catalog:{warehouse.database}")
    start_date, end_date = period_bounds(AS_OF)
    all_dates = [day for (day,) in log.select("txn_date").distinct().collect()]
    report_dates = [day for day in all_dates if day and start_date <= day <= end_date]
    candidates_df = enrich.purchase_candidates(log, (start_date, end_date))
    assert collect_scan_metrics(candidates_df, "numPartitions") == [
        len(report_dates)
    ] and len(report_dates) < len(all_dates)
    assert_matches_sql(candidates_df.drop("txn_date"), odd_dir, "purchase_candidates")


def test_loaded_log_prunes_partitions_and_keeps_quarantined_rows(spark, odd_dir, out):
    loading.load_transaction_log(spark, odd_dir, out)
    shop = tables.read_shop(spark, odd_dir)._replace(
        log=loading.read_loaded_log(spark, out)
    )
    candidates_df = enrich.purchase_candidates(shop.log, period_bounds(AS_OF))
    (plan,) = capture_executed_plans(spark, candidates_df.collect)
    assert re.search(r"PartitionFilters: .*>= 2024-03-01.*< 2024-04-13", plan)
    assert_matches_sql(
        candidates_df.drop("txn_date", "loaded_at"), odd_dir, "purchase_candidates"
    )
    assert_matches_sql(daily_funnel_report(shop, AS_OF), odd_dir, "daily_funnel_report")
    assert_matches_sql(
        try_deep_dive(shop.log, shop.gateway, AS_OF), odd_dir, "try_deep_dive"
    )


def test_indexed_reports_prune_old_partitions_and_avoid_response_shuffle(
    spark, warehouse
):
    shop = tables.read_shop_from_catalog(spark, *map(warehouse.name, INPUT_TABLES))

    def run_reports() -> None:
        pivot_by_period(
            build_both_reports(shop, AS_OF, warehouse.read(ORDER_SPANS))
        ).collect()

    with settings(spark, NO_RUNTIME_FILTER_CONF):
        plans = capture_executed_plans(spark, run_reports)
    log_scans = [scan for plan in plans for scan in find_table_scans(plan, LOG)]
    assert all(
        re.search(r"PartitionFilters: .*>= 2024-(02-29|03-01)", scan)
        for scan in log_scans
    )
    assert any(
        re.search(r"PartitionFilters: .*>= 2024-03-01.*< 2024-04-13", s)
        for s in log_scans
    )
    response_scans = [
        scan for plan in plans for scan in find_table_scans(plan, TOKEN_RESPONSES)
    ]
    assert len(response_scans) == 2 and all(
        "Bucketed: true" in scan for scan in response_scans
    )
    assert not any(
        "response#" in node
        for plan in plans
        for node in find_plan_nodes(plan, "Exchange")
    )


@pytest.mark.parametrize(
    ("name", "reads_old_days"),
    [
        ("daily_scorecard", False),
        ("try_deep_dive", False),
        ("order_outcomes", True),
        ("alert_backtest", True),
        ("flagged_try_deep_dive", True),
    ],
)
def test_rate_queries_use_index_and_bucketed_scans(
    spark, odd_dir, warehouse, name, reads_old_days
):
    def run_query() -> None:
        result = get_queries()[name](spark, f"catalog:{warehouse.database}")
        assert_matches_sql(result, odd_dir, name)

    with settings(spark, NO_RUNTIME_FILTER_CONF):
        plans = capture_executed_plans(spark, run_query)
    assert reads_old_days or scans_pruned_to_report_dates(plans)
    response_scans = [
        scan for plan in plans for scan in find_table_scans(plan, TOKEN_RESPONSES)
    ]
    assert response_scans and all("Bucketed: true" in scan for scan in response_scans)
    assert not any(find_table_scans(plan, RESPONSES) for plan in plans)


def scans_pruned_to_report_dates(plans: list[str]) -> bool:
    scans = [scan for plan in plans for scan in find_table_scans(plan, LOG)]
    pruned = (
        re.search(r"PartitionFilters: .*>= 2024-(02-29|03-01|04-..)", scan)
        for scan in scans
    )
    return bool(scans) and all(pruned)


def test_warehouse_backfill_prunes_old_partitions(spark, odd_dir, warehouse, out):
    start_date = dt.date(2024, 4, 2)
    end_date = dt.date(2024, 4, 11)
    history = fetch_sql_rows(odd_dir, "report_history_backfill")
    expected = [
        row.values() for row in history if start_date <= row["report_date"] <= end_date
    ]

    def run_backfill() -> None:
        source = f"catalog:{warehouse.database}"
        stored_df = reporting.backfill_history(
            spark, source, out, start_date, end_date, only_missing=True
        )
        assert_same_rows(stored_df.collect(), expected)

    assert expected and scans_pruned_to_report_dates(
        capture_executed_plans(spark, run_backfill)
    )


def test_read_order_index_ignores_unrelated_table_with_same_name(spark, out):
    database = generate_unique_name()
    spark.sql(f"CREATE DATABASE {database} LOCATION {{out}}", out=out)
    spark.sql(f"CREATE VIEW {database}.{ORDER_SPANS} AS SELECT 1 AS order_id")
    for data_dir in (f"catalog:{database}", "catalog:nowhere", "catalog:", out):
        assert read_order_index(spark, data_dir) is None


def test_rebuild_compacts_files_and_applies_changes(
    spark, odd_dir, warehouse, tmp_path, out
):
    database = generate_unique_name()
    inventory_before = warehouse.inventory().collect()
    inventory = warehousing.rebuild_warehouse(
        spark, warehouse.root, out, odd_dir, 3, database
    )
    old_stats, new_stats = (
        {row.table: row for row in rows}
        for rows in (inventory_before, inventory.collect())
    )
    assert (
        new_stats[TOKEN_RESPONSES].files == 3
        and old_stats[TOKEN_RESPONSES].files > warehouse.buckets
    )
    assert all(
        new_stats[table].rows == old_stats[table].rows
        for table in (RESPONSES, TOKEN_RESPONSES)
    )
    orders = spark.table(f"{database}.{ORDER_SPANS}").select("order_id").distinct()
    assert (
        new_stats[ORDER_SPANS].rows == orders.count()
        and warehouse.inventory().collect() == inventory_before
    )

    corrected_rows = fetch_sql_rows(odd_dir, "transaction_change_merge")
    schema = schemas.REPORTED_LOG.schema
    stored_rows = spark.table(f"{database}.{LOG}").select(*schema.names).collect()
    assert_same_rows(
        stored_rows, [[row[name] for name in schema.names] for row in corrected_rows]
    )
    empty_delivery_dir = write_tables(
        tmp_path / "next", **generate_edge_case_tables() | {LOG: [], RESPONSES: []}
    )
    report_df = warehousing.run_warehouse(
        spark, empty_delivery_dir, out, AS_OF, database
    )
    corrected_dir = write_tables(
        tmp_path / "corrected", **generate_edge_case_tables() | {LOG: corrected_rows}
    )
    assert_matches_sql(report_df, corrected_dir, "warehouse_report_run")
    scorecard = reporting.grade_saved_report(spark, out, AS_OF)
    assert_matches_sql(scorecard, corrected_dir, "daily_scorecard")


def test_rebuild_advances_order_start_when_first_row_is_deleted_or_moved(
    spark, tmp_path, out, monkeypatch
):
    log = [
        txn(f"old-{order_id}", order_id, "01-05 10:00", 7, 50) for order_id in (1, 2, 3)
    ]
    log += [txn(f"new-{order_id}", order_id, "10:00", 7, 50) for order_id in (1, 2, 3)]
    cdc_fields = {"change_id": 2, "changed_at": parse_timestamp("04-16 10:00")}
    changes = [
        log[0] | cdc_fields | {"op": "D"},
        log[0] | cdc_fields | {"op": "U", "change_id": 1},
        log[1]
        | cdc_fields
        | {"op": "U", "change_id": 3, "txn_time": parse_timestamp("09:00")},
    ]
    data_dir = write_tables(
        tmp_path / "in", payment_transactions=log, transaction_changes=changes
    )
    rebuild_args = (spark, data_dir, out, data_dir, 2, generate_unique_name())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehousing, "_widen_spans", lambda *_: 1 / 0)
        warehousing.rebuild_warehouse(*rebuild_args)
    inventory = warehousing.rebuild_warehouse(*rebuild_args).select("table", "rows")
    assert inventory.collect() == [(ORDER_SPANS, 3), (LOG, 5)]
    start_times = read_order_index(spark, f"catalog:{rebuild_args[-1]}").select(
        "order_id", "began"
    )
    assert dict(start_times.collect()) == {
        1: parse_timestamp("10:00"),
        2: parse_timestamp("09:00"),
        3: parse_timestamp("01-05 10:00"),
    }
    with pytest.raises(ValueError, match="its own folder"):
        warehousing.rebuild_warehouse(spark, f"{out}/warehouse/", out)


@pytest.mark.parametrize("hot_token", [0, None])
def test_token_skewed_in_both_tables_is_spread_across_buckets(
    spark, tmp_path, hot_token
):
    skewed_df = create_skewed_df(spark, hot_token).select(
        col("id").cast("string").alias("txn_id"),
        col("key").cast("string").alias("token"),
        lit("Visa").alias("ec_type"),
        lit(False).alias("is_successful"),
    )
    response_cols = {
        name: lit(value) for name, value in response("", "True", "", "", "").items()
    }
    response_cols |= {
        "token": col("token"),
        "message": col("txn_id"),
        "loaded_at": localtimestamp(),
    }
    target = Warehouse(spark, str(tmp_path), generate_unique_name())
    warehousing.add_responses(target, skewed_df.withColumns(response_cols))
    token_responses = tables.read_catalog_table(
        spark, target.name(TOKEN_RESPONSES), schemas.REPORTED_RESPONSES
    )
    with settings(spark, NO_AQE_CONF):
        joined_df = enrich.classify(skewed_df, token_responses)
        assert largest_task_share(joined_df.select("succeeded")) < 0.22
        assert joined_df.filter("succeeded").count() == (
            200_000 if hot_token is None else 300_000
        )
    assert token_responses.count() <= 200_001


def test_small_batch_prunes_response_row_groups(spark, tmp_path):
    tokens = [uuid.uuid5(uuid.NAMESPACE_OID, str(i)).hex for i in range(30_000)]
    data_dir = write_tables(
        tmp_path / "in", gateway_report=[response(t, "True") for t in tokens]
    )
    target = Warehouse(
        spark, str(tmp_path / "tables"), generate_unique_name(), rows_per_group=500
    )
    warehousing.add_responses(
        target, tables.read_payments_with_load_time(spark, data_dir).gateway
    )

    lookup_tokens = [*tokens[7_000:7_040], tokens[25_000]]
    batch_df = spark.createDataFrame(
        [(t,) for t in [*lookup_tokens, "7 unanswered", None]], "token string"
    )
    matched_df = enrich.prefilter_responses(
        batch_df, tables.scan_gateway_report(spark, str(tmp_path / "tables"))
    )
    assert collect_scan_metrics(matched_df, "numOutputRows") == [1_000]
    assert {row.token for row in matched_df.collect()} == set(lookup_tokens)


def test_late_row_backdates_order_after_interrupted_load(
    spark, tmp_path, out, monkeypatch
):
    database = generate_unique_name()

    def load_and_count_yesterday_auths(
        name: str, log: list[dict], as_of: dt.date = AS_OF
    ) -> list[float]:
        delivery_dir = write_tables(tmp_path / name, payment_transactions=log)
        report_rows = warehousing.run_warehouse(
            spark, delivery_dir, out, as_of, database
        ).collect()
        assert len(report_rows) == 31
        return [
            r.yesterday
            for r in report_rows
            if r.measure in ("TryAuth_Total", "SPL_Auth_Orders")
        ]

    log = [
        txn(f"new-{order_id}", order_id, "10:00", 7, 50) for order_id in (1, 2, None)
    ]
    assert load_and_count_yesterday_auths(
        "first", log, AS_OF + dt.timedelta(days=1)
    ) == [None, None]
    other_partition_files = sorted(Path(out).glob(f"*/report_date={AS_OF}/*.json"))

    late_txns = [
        txn(f"old-{order_id}", order_id, "01-05 10:00", 7, 50) for order_id in (1, None)
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehousing, "_widen_spans", lambda *_: 1 / 0)
        load_and_count_yesterday_auths("stopped", late_txns)
    assert load_and_count_yesterday_auths("again", late_txns) == [1, 1]
    assert spark.table(f"{database}.{LOG}").count() == 5
    assert len(other_partition_files) == 2 and all(
        path.exists() for path in other_partition_files
    )
    assert spark.read.json(f"{out}/deep_dive/report_date={YESTERDAY}").count() == 4


def test_reports_run_on_temp_views_with_different_column_types(spark, odd_dir, out):
    session = spark.newSession()
    log, *other_dfs = tables.read_shop(session, odd_dir)
    utc_time = concat(col("txn_time").cast("string"), lit("Z")).cast("timestamp")
    cast_log = log.withColumns(
        {"txn_time": utc_time, "txn_type": col("txn_type").cast("long")}
    )
    view_names = (LOG, RESPONSES, *INPUT_TABLES[2:])
    for name, df in zip(
        view_names, [cast_log.withColumnRenamed("amount", "Amount"), *other_dfs]
    ):
        df.withColumn("unused", lit(1)).createTempView(name)
    report_df = warehousing.publish_reports(session, *view_names, out, AS_OF)
    assert_matches_sql(report_df, odd_dir, "warehouse_report_run")
    assert_matches_sql(
        tables.scan_transactions(session, "catalog:"), odd_dir, "scan_transactions"
    )

    other_dfs[1].drop("site_part").createOrReplaceTempView("shop_orders")
    with pytest.raises(
        tables.MissingColumnsError, match="shop_orders lacks .*: site_part$"
    ):
        tables.read_shop(session, "catalog:")
    with pytest.raises(tables.MissingTableError, match="nowhere.payment_transactions$"):
        tables.read_shop(session, "catalog:nowhere")


@pytest.mark.parametrize(
    "name",
    ["stream_hourly_success", "report_periods", "gateway_coverage", "try_transactions"],
)
def test_other_queries_run_on_catalog_tables(spark, odd_dir, warehouse, name):
    result = get_queries()[name](spark, f"catalog:{warehouse.database}")
    assert_matches_sql(result, odd_dir, name)


@pytest.mark.parametrize("name", ["stream_hourly_success", "try_deep_dive"])
def test_queries_accept_directory_with_date_partitioned_log(
    spark, odd_dir, warehouse, name
):
    assert "txn_date" in tables.scan_transactions(spark, warehouse.root).columns
    assert_matches_sql(get_queries()[name](spark, warehouse.root), odd_dir, name)


def test_rejects_database_name_conflict_and_sql_injection(spark, warehouse, out):
    for database in (warehouse.database, "shop; DROP"):
        with pytest.raises(ValueError, match="database"):
            Warehouse(spark, out, database)
