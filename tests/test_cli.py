"""Test the command-line interface."""

import pytest

from tests.compare import assert_matches_sql
from tillwatch import cli
from tillwatch.plans.catalog import get_queries


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_list_describes_every_query(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_queries())
    assert all(line.endswith(".") for line in lines)


def test_job_accepts_as_of_option(sample_dir, capsys):
    assert cli.main(["deep-dive", sample_dir, "--as-of", "2024-04-13"]) == 0
    yesterday_line = next(
        line for line in capsys.readouterr().out.splitlines() if "P4." in line
    )
    assert yesterday_line.split("|")[2].strip().isdigit()


def test_stream_accepts_files_per_batch_option(sample_dir, out, capsys):
    assert (
        cli.main(["stream-auth-state", sample_dir, out, "--files-per-batch", "1"]) == 0
    )
    assert "first_try" in capsys.readouterr().out


def test_query_saves_result_as_parquet(spark, sample_dir, out):
    assert cli.main(["query", "order_key_audit", sample_dir, "--save-to", out]) == 0
    assert_matches_sql(spark.read.parquet(out), sample_dir, "order_key_audit")


def test_query_rejects_unsupported_as_of_option(sample_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "order_key_audit", sample_dir, "--as-of", "2024-04-13"])
    assert "takes no --as-of" in capsys.readouterr().err


def test_missing_column_is_reported_without_traceback(spark, tmp_path, out, capsys):
    spark.range(1).toDF("order_id").write.parquet(
        f"{tmp_path}/payment_transactions.parquet"
    )
    assert cli.main(["daily-report", str(tmp_path), out]) == 1
    assert (
        "payment_transactions lacks needed columns: txn_id" in capsys.readouterr().err
    )


def test_missing_table_is_reported_without_traceback(out, capsys):
    assert cli.main(["publish", "no_log", "b", "c", "d", out]) == 1
    assert "no table or view is named no_log" in capsys.readouterr().err
