"""Test batch job outputs and check that reruns and restarts do not lose or duplicate data."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import hll_sketch_estimate

from tests.build import (
    AS_OF,
    YESTERDAY,
    add_file,
    parse_timestamp,
    response,
    txn,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.faults import stop_after_write
from tests.odd_shop import generate_edge_case_tables
from tests.test_query_plans import capture_executed_plans
from tillwatch import rules
from tillwatch.jobs import archive, corrections, loading, reporting, upkeep
from tillwatch.operators import periods
from tillwatch.operators.outcomes import OUTCOME_KEY
from tillwatch.sources.schemas import DAILY_REPORT, GATEWAY_REPORT, TRANSACTIONS
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import read_table

GRADE_COLUMNS = ("attempts", "rate", "baseline", "status")


def read_saved_json_lines(output_dir: str, report_date: dt.date) -> list[dict]:
    files = Path(f"{output_dir}/daily_report/report_date={report_date}").glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def read_quarantine(spark, output_dir: str, table_name: str):
    return StoredTable(spark, f"{output_dir}/quarantine/{table_name}").read()


def test_morning_rerun_overwrites_only_its_date_partition(
    spark, tmp_path, out, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "in", payment_transactions=[txn("a", 1, "10:00", 0, 30)]
    )
    reporting.run_morning(spark, data_dir, out, AS_OF + dt.timedelta(days=1))
    reporting.run_morning(spark, data_dir, out, AS_OF)
    other_partition_rows = read_saved_json_lines(out, AS_OF)

    add_file(data_dir, TRANSACTIONS.name, [txn("b", 2, "11:00", 0, 30, "Visa", False)])
    monkeypatch.setattr(periods, "business_today", lambda: AS_OF)
    scorecard = {
        (row.funnel, row.period): row
        for row in reporting.run_morning(spark, data_dir, out).collect()
    }

    assert scorecard["BUY", "Yesterday"].overall == "50.0%"
    assert [list(line) for line in read_saved_json_lines(out, YESTERDAY)] == [
        DAILY_REPORT.names
    ] * 4
    assert read_saved_json_lines(out, AS_OF) == other_partition_rows
    counts_df = spark.read.parquet(f"{out}/scorecard").groupBy("report_date").count()
    assert dict(counts_df.collect()) == {YESTERDAY: 16, AS_OF: 16}
    headlines_df = spark.read.parquet(
        f"{out}/headlines/report_date={YESTERDAY}"
    ).dropna()
    assert [row.headline for row in headlines_df.collect()] == [
        "BUY - 2 attempts yesterday"
    ]


def test_incomplete_report_lists_missing_periods_and_writes_nothing(
    spark, tmp_path, out
):
    report_path = tmp_path / "report.json"
    report_path.write_text(json.dumps([{"Period": "P4. Yesterday"}, {"Period": "MTD"}]))
    with pytest.raises(
        reporting.IncompleteReportError, match="lacks: Last 7d, Prev month$"
    ):
        reporting.grade_report_file(spark, str(report_path), out, AS_OF)
    assert not Path(out).exists()


def test_empty_report_lists_all_periods_as_missing(spark, tmp_path, out):
    report_path = tmp_path / "report.json"
    report_path.write_text("[]")
    with pytest.raises(
        reporting.IncompleteReportError, match="7d, MTD, Prev month, Yesterday$"
    ):
        reporting.grade_report_file(spark, str(report_path), out, AS_OF)


def test_morning_run_validates_during_write(spark, odd_dir, out, monkeypatch):
    plans = capture_executed_plans(
        spark, lambda: reporting.run_morning(spark, odd_dir, out, AS_OF)
    )
    scan_plans = [plan for plan in plans if "Scan json" in plan]
    assert len(scan_plans) == 3 and all(
        "InsertIntoHadoopFsRelation" in plan for plan in scan_plans
    )

    report_df = spark.createDataFrame(
        read_saved_json_lines(out, YESTERDAY), DAILY_REPORT
    )
    monkeypatch.setattr(
        reporting, "daily_funnel_report", lambda *_: report_df.filter("Period > 'P2'")
    )
    with pytest.raises(reporting.IncompleteReportError, match="lacks: Prev month$"):
        reporting.run_morning(spark, odd_dir, f"{out}-broken", AS_OF)
    assert not Path(f"{out}-broken/scorecard").exists()


def test_grading_uses_last_row_of_duplicate_period(spark, tmp_path, out):
    rows = [{"Period": period.label, "Buy_Overall": 80.0} for period in rules.PERIODS]
    report_path = tmp_path / "report.json"
    report_path.write_text(
        json.dumps([*rows, {"Period": "Yesterday", "Buy_Overall": 70}], indent=2)
    )
    scorecard_df = reporting.grade_report_file(
        spark, str(report_path), out, AS_OF
    ).dropna(subset="delta_text")
    assert [(row.delta_text, row.overall_status) for row in scorecard_df.collect()] == [
        ("-10.0pp", "red")
    ]


def test_overlapping_backfills_match_full_backfill(spark, odd_dir, out):
    partial_df = reporting.backfill_history(
        spark, odd_dir, out, last_date=dt.date(2024, 4, 5)
    )
    assert max(row.report_date for row in partial_df.collect()) == dt.date(2024, 4, 5)
    march_files = sorted(Path(out).glob("report_history/report_date=2024-03-*/*"))
    history_df = reporting.backfill_history(
        spark, odd_dir, out, first_date=dt.date(2024, 4, 1)
    )
    assert_matches_sql(history_df, odd_dir, "report_history_backfill")
    assert (
        sorted(Path(out).glob("report_history/report_date=2024-03-*/*")) == march_files
    )


def test_backfill_of_missing_dates_preserves_existing_partitions(spark, odd_dir, out):
    reporting.backfill_history(spark, odd_dir, out, YESTERDAY, YESTERDAY)
    files = set(Path(out).rglob("*.parquet"))
    for _ in range(2):
        history_df = reporting.backfill_history(spark, odd_dir, out, only_missing=True)
        assert files <= set(Path(out).rglob("*.parquet"))
        files = set(Path(out).rglob("*.parquet"))
    assert_matches_sql(history_df, odd_dir, "report_history_backfill")


def test_transaction_load_is_idempotent_and_lossless(spark, odd_dir, out):
    for _ in range(2):
        loading.load_transaction_log(spark, odd_dir, out)
    tables = (
        spark.read.parquet(f"{out}/transactions"),
        read_quarantine(spark, out, "transactions"),
    )
    actual = [
        row
        for table in tables
        for row in table.select(*TRANSACTIONS.schema.names).collect()
    ]
    assert_same_rows(actual, read_table(spark, odd_dir, TRANSACTIONS).collect())


@pytest.mark.parametrize(
    ("job", "feed", "table"),
    [
        (loading.load_transaction_log, "payment_transactions", "transactions"),
        (loading.load_gateway_export, "gateway_export", "exported_responses"),
        (loading.store_order_sketches, "payment_transactions", "order_sketches"),
        (archive.grade_archive, "saved_reports", "saved_scorecards"),
    ],
)
def test_incremental_loads_with_overlapping_partitions_match_full_load(
    spark, odd_dir, tmp_path, out, job, feed, table
):
    def read_output_rows(output_dir: str) -> list:
        df = spark.read.parquet(f"{output_dir}/{table}")
        if "sketch" in df.columns:
            df = df.withColumn("sketch", hll_sketch_estimate("sketch"))
        return df.collect()

    job(spark, odd_dir, f"{out}-whole")
    rows = generate_edge_case_tables()[feed]
    first_dir, second_dir = (
        write_tables(tmp_path / f"in{n}", **{feed: rows[n::2]}) for n in range(2)
    )
    job(spark, first_dir, out)
    with stop_after_write(f"{table}_journal", "staged"):
        job(spark, second_dir, out)
    # Simulate a crash during the partition swap by moving one date partition out of the table.
    next(Path(out, table).glob("*date=*")).rename(tmp_path / "half-swapped")
    for _ in range(2):
        job(spark, second_dir, out)
        assert_same_rows(read_output_rows(out), read_output_rows(f"{out}-whole"))


def test_corrected_row_is_removed_from_quarantine(spark, tmp_path, out):
    for order_id, verdict in ((None, "no_order"), (1, "loaded")):
        transactions = [txn("a", order_id, "10:00", 0, 30)]
        data_dir = write_tables(tmp_path / verdict, payment_transactions=transactions)
        totals_df = loading.load_transaction_log(spark, data_dir, out)
        assert totals_df.collect() == [(verdict, YESTERDAY, 1, 30)]


def test_export_lines_are_loaded_or_quarantined_exactly_once(spark, odd_dir, out):
    for _ in range(2):
        parsed_rows = loading.load_gateway_export(spark, odd_dir, out).collect()
    responses_df = spark.read.parquet(f"{out}/exported_responses").drop(
        "load_date", "line_id"
    )
    assert responses_df.schema == GATEWAY_REPORT.schema
    assert_same_rows(
        responses_df.drop("loaded_at").collect(),
        [r[2:] for r in parsed_rows if r.verdict == "ok"],
    )
    raw_lines = {
        row["line_id"]: row["raw_line"]
        for row in generate_edge_case_tables()["gateway_export"]
    }
    rejected = [
        (r.line_id, r.verdict, raw_lines[r.line_id])
        for r in parsed_rows
        if r.verdict != "ok"
    ]
    quarantine_df = read_quarantine(spark, out, "gateway_export")
    assert_same_rows(
        quarantine_df.select("line_id", "verdict", "raw_line").collect(), rejected
    )


def test_rejected_reports_are_quarantined_with_their_payload(spark, odd_dir, out):
    results = archive.validate_archive(spark, odd_dir, out).collect()
    payloads = {
        row["run_id"]: row["payload"]
        for row in generate_edge_case_tables()["saved_reports"]
    }
    rejected = [
        (r.run_id, r.verdict, payloads[r.run_id]) for r in results if r.verdict != "ok"
    ]
    quarantine_df = read_quarantine(spark, out, "saved_reports")
    assert_same_rows(
        quarantine_df.select("run_id", "verdict", "payload").collect(), rejected
    )


@pytest.mark.parametrize(
    ("job", "feed", "name"),
    [
        (archive.consolidate_archive, "saved_reports", "report_history_upsert"),
        (upkeep.upsert_gateway_report, "gateway_export", "gateway_report_upsert"),
        (
            upkeep.merge_transaction_changes,
            "transaction_changes",
            "transaction_change_merge",
        ),
    ],
)
def test_merge_handles_out_of_order_and_overlapping_batches(
    spark, odd_dir, tmp_path, out, job, feed, name
):
    tables = generate_edge_case_tables()
    one_third = len(tables[feed]) // 3
    for i, rows in enumerate([tables[feed][one_third:], tables[feed][: 2 * one_third]]):
        merged_df = job(
            spark, write_tables(tmp_path / f"in{i}", **tables | {feed: rows}), out
        )
    assert_matches_sql(merged_df, odd_dir, name)


def test_consolidates_archive_in_single_batch(spark, odd_dir, out):
    history_df = archive.consolidate_archive(spark, odd_dir, out, batches=1)
    assert_matches_sql(history_df, odd_dir, "report_history_upsert")


def test_merge_recovers_from_crash_after_initial_load(spark, odd_dir, out):
    with stop_after_write("current_transactions", "log"):
        upkeep.merge_transaction_changes(spark, odd_dir, out)
    merged_df = upkeep.merge_transaction_changes(spark, odd_dir, out)
    assert_matches_sql(merged_df, odd_dir, "transaction_change_merge")


def test_incremental_refresh_matches_diff_of_full_recomputes(
    spark, odd_dir, tmp_path, out
):
    cutoff = parse_timestamp("04-11 12:00")
    tables = generate_edge_case_tables()
    for name in (TRANSACTIONS.name, GATEWAY_REPORT.name):
        tables[name] = [row for row in tables[name] if row["loaded_at"] < cutoff]
    old, new = (
        {
            tuple(row.pop(key) for key in OUTCOME_KEY): row
            for row in fetch_sql_rows(data_dir, "order_outcomes")
        }
        for data_dir in (write_tables(tmp_path / "early", **tables), odd_dir)
    )
    expected = [
        (*key, "delete", None, None, None) for key in old.keys() - new.keys()
    ] + [
        (*key, "update" if key in old else "insert", *row.values())
        for key, row in new.items()
        if old.get(key) != row
    ]
    assert {row[3] for row in expected} == {"insert", "update", "delete"}

    assert_same_rows(
        upkeep.refresh_order_outcomes(spark, odd_dir, out, cutoff).collect(), expected
    )
    files = sorted(Path(out).rglob("*"))
    assert upkeep.refresh_order_outcomes(spark, odd_dir, out, cutoff).isEmpty()
    assert sorted(Path(out).rglob("*")) == files
    assert_matches_sql(
        upkeep.get_outcomes_table(spark, out).read(), odd_dir, "order_outcomes"
    )


def test_late_arriving_response_updates_existing_order(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "in", payment_transactions=[txn("a", 1, "01-05 10:00", 0, 30)]
    )
    upkeep.refresh_order_outcomes(spark, data_dir, out)
    add_file(data_dir, GATEWAY_REPORT.name, [response("a", "False")])
    changes = upkeep.refresh_order_outcomes(spark, data_dir, out).collect()
    assert [(row.funnel, row.change_kind, row.success) for row in changes] == [
        ("Buy", "update", False)
    ]


@pytest.mark.parametrize("lagging", [GATEWAY_REPORT.name, TRANSACTIONS.name])
def test_refresh_catches_up_lagging_feed(spark, odd_dir, tmp_path, out, lagging):
    tables = generate_edge_case_tables()
    tables[lagging] = [
        row
        for row in tables[lagging]
        if row["loaded_at"] < parse_timestamp("04-05 00:00")
    ]
    upkeep.refresh_order_outcomes(
        spark, write_tables(tmp_path / "lagging", **tables), out
    )
    assert not upkeep.refresh_order_outcomes(spark, odd_dir, out).isEmpty()
    assert_matches_sql(
        upkeep.get_outcomes_table(spark, out).read(), odd_dir, "order_outcomes"
    )


def test_refresh_detects_order_table_changes_without_new_transactions(
    spark, tmp_path, out
):
    transactions = [txn("a", 1, "01-05 10:00", 0, 30)]
    billed_orders = [{"order_id": 1, "attempts": 1}]
    steps = [
        (10, [], []),
        (10, billed_orders, [("Sub", "insert")]),
        (1, billed_orders, [("Buy", "insert"), ("Sub", "delete")]),
    ]
    for i, (site_part, recurring_orders, expected) in enumerate(steps):
        data_dir = write_tables(
            tmp_path / f"in{i}",
            payment_transactions=transactions,
            shop_orders=[{"order_id": 1, "site_part": site_part}],
            recurring_orders=recurring_orders,
        )
        changes_df = upkeep.refresh_order_outcomes(spark, data_dir, out)
        assert sorted(changes_df.select("funnel", "change_kind").collect()) == expected
        assert_matches_sql(
            upkeep.get_outcomes_table(spark, out).read(), data_dir, "order_outcomes"
        )


def test_incremental_corrections_match_full_recompute_after_crash(spark, tmp_path, out):
    tables = generate_edge_case_tables()
    new_date_insert = {
        "change_id": 999,
        "op": "I",
        "changed_at": parse_timestamp("04-16 10:00"),
    }
    tables["transaction_changes"].append(
        txn("added", 9, "02-10 10:00", 0, 30) | new_date_insert
    )
    full_dir = write_tables(tmp_path / "whole", **tables)
    corrected_tables = {
        TRANSACTIONS.name: fetch_sql_rows(full_dir, "transaction_change_merge"),
        GATEWAY_REPORT.name: fetch_sql_rows(full_dir, "gateway_report_upsert"),
    }
    corrected_dir = write_tables(tmp_path / "corrected", **tables | corrected_tables)
    old, new = (
        {
            (row["first_date"], row["funnel"], row["metric"]): [
                row[name] for name in GRADE_COLUMNS
            ]
            for row in fetch_sql_rows(data_dir, "daily_traffic_lights")
        }
        for data_dir in (full_dir, corrected_dir)
    )

    def classify_change(key: tuple) -> str:
        if key not in old or key not in new:
            return "added" if key in new else "removed"
        if old[key] == new[key]:
            return "same"
        return "restated" if old[key][-1] == new[key][-1] else "regraded"

    all_nulls = [None] * len(GRADE_COLUMNS)
    expected = [
        (*k, *old.get(k, all_nulls), *new.get(k, all_nulls), classify_change(k))
        for k in old | new
    ]
    assert {row[-1] for row in expected} == {
        "added",
        "removed",
        "regraded",
        "restated",
        "same",
    }

    feeds = (TRANSACTIONS.name, "transaction_changes", "gateway_export")
    partial_dir = write_tables(
        tmp_path / "half", **tables | {feed: tables[feed][::2] for feed in feeds}
    )
    with stop_after_write("current_responses", "export"):
        corrections.run_corrections(spark, partial_dir, out, deliveries=1)
    assert_same_rows(
        corrections.run_corrections(spark, full_dir, out).collect(), expected
    )
    grades_df = StoredTable(spark, f"{out}/grades").read()
    assert_matches_sql(grades_df, corrected_dir, "daily_traffic_lights")
    assert not read_quarantine(spark, out, "gateway_export").isEmpty()
