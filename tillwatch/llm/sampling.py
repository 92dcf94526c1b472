"""Draw a size-limited sample of labelled texts for classifier training."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from tillwatch.llm.rows import KEY, to_keyed_rows, store, text_or_empty


def _sampling_hash() -> Column:
    return xxhash64(*KEY).alias("draw")


def build_sampling_frame(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, the sampling hash (``draw``), the text size (``bytes``) and ``columns``."""
    extra_columns = (col("rest")[name].alias(name) for name in columns)
    text_bytes = octet_length(text_or_empty()).alias("bytes")
    return to_keyed_rows(docs).select(
        "doc_id", _sampling_hash(), text_bytes, *extra_columns
    )


def sample_stratified_texts(
    docs: DataFrame,
    eligible_df: DataFrame,
    strata: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> pa.Table:
    """Return a stratified sample of full texts within the row and byte limits, in random order.

    ``eligible_df`` holds the candidate rows from ``build_sampling_frame``. Both limits are split
    evenly across strata, and quota unused by small strata is redistributed to larger ones. If there
    are more strata than ``max_rows``, the largest get one row each.

    The result has the ``strata`` columns, ``text`` as bytes, and ``weight``, the number of eligible
    rows each sampled row represents. The sample depends only on row content, and duplicate rows
    count once.
    """
    eligible_df = store(eligible_df.select(*strata, "draw", "bytes").distinct())
    eligible_df = eligible_df.withColumn("stratum", to_json(struct(*strata)))
    ranked_strata_df = (
        eligible_df.groupBy("stratum").count().orderBy(desc("count"), "stratum")
    )
    counts_df = store(ranked_strata_df.limit(max_rows))
    stratum_counts = dict(counts_df.collect())
    row_quota = _max_min_fair_share(list(stratum_counts.values()), max_rows)

    # Oversample by 2x so that a stratum is unlikely to fall short of its quota.
    uniform = col("draw") / 2.0**64 + 0.5
    candidates_df = eligible_df.join(broadcast(counts_df), "stratum").filter(
        uniform * col("count") <= 2 * row_quota
    )
    by_stratum = defaultdict(list)
    for row in sorted(candidates_df.collect(), key=lambda row: row["draw"]):
        by_stratum[row["stratum"]].append(row)

    byte_demands = [
        sum(row["bytes"] for row in rows[:row_quota]) for rows in by_stratum.values()
    ]
    byte_quota = _max_min_fair_share(byte_demands, max_bytes)
    sampled_rows = []
    for stratum, rows in by_stratum.items():
        remaining_bytes, selected = byte_quota, []
        for row in rows[:row_quota]:
            if row["bytes"] <= remaining_bytes:
                remaining_bytes -= row["bytes"]
                selected.append([row[name] for name in (*strata, "draw")])
        sampled_rows += [
            (*values, stratum_counts[stratum] / len(selected)) for values in selected
        ]

    schema = eligible_df.select(*strata, "draw", lit(1.0).alias("weight")).schema
    sample_df = broadcast(docs.sparkSession.createDataFrame(sampled_rows, schema))
    texts_df = to_keyed_rows(docs).select(
        _sampling_hash(), text_or_empty().cast("binary").alias("text")
    )
    return (
        texts_df.join(sample_df, "draw")
        .distinct()
        .orderBy("draw", *strata)
        .drop("draw")
        .toArrow()
    )


def _max_min_fair_share(demands: list[int], capacity: int) -> int:
    """Return the max-min fair cap on each share of ``capacity``. Smaller demands are met in full."""
    for num_satisfied, demand in enumerate(sorted(demands)):
        num_remaining = len(demands) - num_satisfied
        if demand * num_remaining > capacity:
            return capacity // num_remaining
        capacity -= demand
    return max(demands, default=0)


def assign_folds(groups: np.ndarray, num_folds: int) -> np.ndarray:
    """Assign each group's rows round-robin to ``num_folds`` folds, starting at fold 0."""
    folds = np.empty(len(groups), int)
    for group in np.unique(groups):
        row_indices = np.flatnonzero(groups == group)
        folds[row_indices] = np.arange(len(row_indices)) % num_folds
    return folds
