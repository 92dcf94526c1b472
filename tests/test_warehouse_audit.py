"""Test that reports stay correct after an interrupted load and audits find injected corruption."""

import datetime as dt

import pytest
from pyspark.sql.functions import col

from tests.build import AS_OF, parse_timestamp, response, txn, write_tables
from tests.compare import assert_same_rows
from tests.test_warehouse import INPUT_TABLES, generate_unique_name
from tillwatch import cli
from tillwatch.jobs import warehousing
from tillwatch.sources import schemas
from tillwatch.sources.stored_table import StoredTable
from tillwatch.sources.tables import MissingTableError
from tillwatch.sources.warehouse import (
    LOG,
    ORDER_SPANS,
    RESPONSES,
    TOKEN_RESPONSES,
    Warehouse,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), generate_unique_name(), buckets=2
    )


def audit(spark, warehouse, output_dir):
    return warehousing.audit_warehouse(
        spark, warehouse.root, output_dir, warehouse.database
    )


def read_audit_findings(spark, output_dir) -> list:
    return StoredTable(spark, f"{output_dir}/warehouse_faults").read().collect()


def load_all_but_the_last_table(spark, delivery_dir: str, warehouse: Warehouse) -> None:
    original_append = warehouse.append
    pending = {LOG, ORDER_SPANS, RESPONSES, TOKEN_RESPONSES}

    def append_or_raise(table, df):
        pending.remove(table)
        if not pending:
            raise InterruptedError
        original_append(table, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "append", append_or_raise)
        warehousing.load_delivery(spark, delivery_dir, warehouse)


def test_interrupted_load_does_not_count_old_order_as_new(
    spark, warehouse, tmp_path, out
):
    initial_txns = [txn("old", 1, "01-05 10:00", 7, 50), txn("new", 2, "10:00", 7, 50)]
    warehousing.load_delivery(
        spark, write_tables(tmp_path / "a", **{LOG: initial_txns}), warehouse
    )
    second_delivery_dir = write_tables(
        tmp_path / "b", **{LOG: [txn("retry", 1, "11:00", 7, 50)]}
    )
    load_all_but_the_last_table(spark, second_delivery_dir, warehouse)

    table_names = map(warehouse.name, INPUT_TABLES)
    index_table = warehouse.name(ORDER_SPANS)
    report_df = warehousing.publish_reports(
        spark, *table_names, out, AS_OF, index_table
    )
    assert report_df.filter("measure = 'TryAuth_Total'").first().yesterday == 1
    with pytest.raises(warehousing.InconsistentWarehouseError, match="1 wrong_span"):
        audit(spark, warehouse, out)

    warehousing.load_delivery(spark, second_delivery_dir, warehouse)
    assert audit(spark, warehouse, out).filter(col("table") == LOG).first().rows == 3
    assert read_audit_findings(spark, out) == []


def test_audit_accepts_nulls_duplicates_and_empty_tables(
    spark, odd_dir, warehouse, tmp_path, out
):
    warehousing.load_delivery(spark, write_tables(tmp_path / "empty"), warehouse)
    assert audit(spark, warehouse, out).collect() == []
    warehousing.load_delivery(spark, odd_dir, warehouse)
    assert (
        audit(spark, warehouse, out).count() == 4
        and read_audit_findings(spark, out) == []
    )


def test_audit_reports_every_corruption_type(
    spark, warehouse, tmp_path, out, monkeypatch, capsys
):
    log = [
        txn("a", 1, "23:30", 7, 50),
        txn("b", None, "10:00", 7, 50),
        txn("c", 3, None, 7, 50),
    ]
    gateway = [response("a", "True"), response("a", "True"), response("b", "False")]
    delivery_dir = write_tables(tmp_path / "in", **{LOG: log, RESPONSES: gateway})
    warehousing.load_delivery(spark, delivery_dir, warehouse)

    def append_rows(table: str, *rows: dict) -> None:
        warehouse.append(
            table, spark.createDataFrame(list(rows), warehouse.read(table).schema)
        )

    null_date_txn = txn("d", None, "01-05 10:00", 7, 50) | {
        schemas.LOG_DATE_COLUMN: None
    }
    append_rows(LOG, log[0] | {schemas.LOG_DATE_COLUMN: AS_OF}, null_date_txn)
    append_rows(
        ORDER_SPANS,
        {
            "order_id": 9,
            "began": parse_timestamp("03-01 08:00"),
            "last_date": dt.date(2024, 3, 2),
        },
    )
    append_rows(RESPONSES, response("c", "True"))
    append_rows(TOKEN_RESPONSES, response("a", "True"), response("b", "True"))

    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    assert (
        cli.main(
            ["audit-warehouse", warehouse.root, out, "--database", warehouse.database]
        )
        == 1
    )
    assert (
        "1 repeated_id, 2 wrong_date, 2 wrong_responses, 2 wrong_span"
        in capsys.readouterr().err
    )
    approved = '{"gateway_succeeded":"True"}'
    declined = '{"gateway_succeeded":"False"}'
    span_suffix = "10:00:00 to 2024-04-12"
    expected = [
        ("wrong_date", "a", "2024-04-13", "2024-04-12"),
        ("wrong_date", "d", None, "2024-01-05"),
        ("repeated_id", "a", "2", "1"),
        ("wrong_span", None, f"2024-04-12 {span_suffix}", f"2024-01-05 {span_suffix}"),
        ("wrong_span", "9", "2024-03-01 08:00:00 to 2024-03-02", None),
        ("wrong_responses", "b", f"[{declined},{approved}]", f"[{declined}]"),
        ("wrong_responses", "c", None, f"[{approved}]"),
    ]
    assert_same_rows(read_audit_findings(spark, out), expected)

    database = generate_unique_name()
    warehousing.rebuild_warehouse(spark, warehouse.root, out, database=database)
    with pytest.raises(
        warehousing.InconsistentWarehouseError, match="has 1 repeated_id;"
    ):
        warehousing.audit_warehouse(spark, f"{out}/warehouse", out, database)


def test_audit_raises_for_missing_warehouse_directory(spark, tmp_path, out):
    with pytest.raises(MissingTableError, match="holds no warehouse"):
        warehousing.audit_warehouse(
            spark, str(tmp_path / "nowhere"), out, generate_unique_name()
        )
    assert not (tmp_path / "nowhere").exists()
