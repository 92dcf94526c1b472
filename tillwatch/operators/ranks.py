"""Exact ranks of values within a few very large groups, for medians and deciles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tillwatch.operators.sliced_window import SlicedWindow, group_sum, sum_before
from tillwatch.sources.scratch import materialize


def rank_values(
    rows: DataFrame, keys: Sequence[str], value_column: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct value, with rank counts and any extra ``aggregates``.

    In the output, ``rows`` counts the rows with that value, ``rows_below`` counts the group's rows
    with a smaller value, and ``group_rows`` is the size of the group.
    """
    counts = materialize(
        rows.groupBy(*keys, value_column).agg(count("*").alias("rows"), *aggregates)
    )
    return SlicedWindow(counts, keys, [value_column]).annotate(
        counts, rows_below=sum_before(col("rows")), group_rows=group_sum(col("rows"))
    )
