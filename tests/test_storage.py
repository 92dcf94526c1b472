"""Tests for input readers, scratch directories and ``StoredTable``."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from tillwatch.operators.keyed import DELETED_COLUMN
from tillwatch.sources import scratch, tables
from tillwatch.sources.schemas import TRANSACTIONS
from tillwatch.sources.stored_table import StoredTable


def create_key_value_df(spark, values: str):
    return spark.sql(f"SELECT int(k) AS k, int(v) AS v FROM VALUES {values} AS t(k, v)")


def read_as_dict(table: StoredTable) -> dict:
    rows = table.read().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_missing_column_fails_only_readers_that_require_it(spark, sample_dir, tmp_path):
    tables.scan_transactions(spark, sample_dir).write.parquet(
        f"{tmp_path}/{TRANSACTIONS.name}.parquet"
    )
    assert not tables.scan_transactions(spark, str(tmp_path)).isEmpty()
    for reader in (tables.read_table, tables.stream_table):
        with pytest.raises(
            tables.MissingColumnsError, match="payment_transactions.*loaded_at"
        ):
            reader(spark, str(tmp_path), TRANSACTIONS)


def mock_cluster_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=Mock()
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    paths = {scratch.new_scratch_path(session, "work") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs:///shared/work-") for path in paths)
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(mock_cluster_session(master, {}))


@pytest.mark.parametrize(
    ("bulk", "compacted_to"), [(0, "snapshot"), (20_000, "rollup")]
)
def test_merge_inserts_updates_and_deletes_across_compaction(
    spark, out, bulk, compacted_to
):
    table = StoredTable(spark, out, ["k"], max_changes=3)
    assert not table.exists()
    unchanged_df = spark.range(10, 10 + bulk).selectExpr("int(id) AS k", "int(id) AS v")
    unchanged = dict(unchanged_df.collect())
    table.merge(
        create_key_value_df(spark, "(1, 1), (2, 2), (NULL, 3)").union(unchanged_df),
        "first",
    )
    first_version_df = table.read()
    table.merge(create_key_value_df(spark, "(1, 10), (NULL, 30), (4, 4)"), "second")
    table.merge(
        create_key_value_df(spark, "(1, 0), (2, 0)").withColumn(
            DELETED_COLUMN, lit(True)
        ),
        "third",
    )
    assert read_as_dict(table) == {None: 30, 4: 4} | unchanged
    table.merge(create_key_value_df(spark, "(2, 20)"), "fourth")
    assert table.last_label() == "fourth"
    table.merge(create_key_value_df(spark, "(4, 40)"), "fifth")
    assert read_as_dict(table) == {None: 30, 4: 40, 2: 20} | unchanged
    files = " ".join(table.read().inputFiles())
    assert f"{compacted_to}-fourth" in files and "third" not in files
    assert dict(first_version_df.collect()) == {1: 1, 2: 2, None: 3} | unchanged


def test_upsert_keeps_highest_ranked_row_per_key(spark, out):
    table = StoredTable(spark, out, ["k"])
    table.upsert(
        create_key_value_df(spark, "(1, 5), (1, 7), (2, NULL)"), col("v"), "first"
    )
    table.upsert(
        create_key_value_df(spark, "(1, 6), (2, 1), (3, 1), (3, 1)"), col("v"), "second"
    )
    assert read_as_dict(table) == {1: 7, 2: 1, 3: 1}


def test_incomplete_write_is_ignored(spark, out):
    table = StoredTable(spark, out, ["k"])
    table.replace(create_key_value_df(spark, "(1, 1)"), "whole")
    incomplete_dir = Path(out) / "00000002-snapshot-cut-short"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert (table.last_label(), read_as_dict(table)) == ("whole", {1: 1})
    table.merge(create_key_value_df(spark, "(2, 2)"), "next")
    assert read_as_dict(table) == {1: 1, 2: 2}
