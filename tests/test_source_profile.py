"""Test that large-table profiles are exact and per-task memory stays bounded as data grows."""

import re

import pytest

from tests.compare import assert_same_rows
from tests.test_data_movement import get_shuffle_nodes
from tillwatch.analysis.quality import source_quality_profile
from tillwatch.operators import keyed


@pytest.mark.parametrize("count", [12_000, 36_000])
def test_distinct_count_partitions_scale_with_row_count(
    spark, sliced, monkeypatch, count
):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 1_000)
    df = spark.range(count).selectExpr(
        "string(id) AS own",
        "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN string(id) END AS skewed",
        "CASE WHEN id > 1 THEN id DIV 2 END AS paired",
    )
    profile = source_quality_profile({"t": df})
    shuffles = " ".join(get_shuffle_nodes(spark, profile.collect))
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*value#\w+, (\d+)\)", shuffles
    )
    assert sum(int(n) >= count / 1_000 for n in partition_counts) == len(df.columns)
    expected = [
        ("t", "own", count, 0, count, 1),
        ("t", "skewed", count, count // 3, count // 3 + 1, count // 3),
        ("t", "paired", count, 2, count // 2 - 1, 2),
    ]
    assert_same_rows(profile.collect(), expected)
