"""Mine training triplets: an anchor, a same-label positive and a hard negative with another label.

The quantized rows are materialized once, sorted by descending length (L2 norm), and never shuffled.
Anchors are broadcast in blocks of bounded size. Each task splits its rows into length buckets,
searches them by coordinate pruning with progressively higher thresholds, and emits only its top-k
rows per anchor and score band.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    collect_list,
    desc,
    forall,
    get,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillwatch.llm import arrays
from tillwatch.llm.coordinate_pruning import (
    MAX_SQUARED_LENGTH,
    NO_SCORE,
    LengthBucket,
    BandTopK,
    Vectors,
)
from tillwatch.llm.rows import store

_BUCKET_ROWS, _BUCKET_COMPONENTS = 2_048, 1 << 21
_ANCHORS_PER_STEP = 128
# A task's per-anchor overhead beyond the vector itself, measured in vector components.
_ANCHOR_WEIGHT = 64
_CANDIDATES_SCHEMA = "anchor long, band long, vec_id long, score long"


class _TopKSearch(NamedTuple):
    """Per-partition search for the top ``count`` rows in each score band of a block of anchors."""

    block: Broadcast
    dimensions: int
    count: int
    same_label: bool

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = self.block.value
        anchors = Vectors.of(block["vector"], self.dimensions)
        labels = block["label"].unique()
        focus_coords = anchors.focus()
        anchor_ids = block["vec_id"].to_numpy()
        anchor_labels = pc.index_in(block["label"], labels).to_numpy()
        top_k = BandTopK(*_band_limits(block["bands"]), self.count)

        for rows in _length_buckets(batches, self.dimensions):
            bucket = LengthBucket(Vectors.of(rows["vector"], self.dimensions))
            row_ids = rows["vec_id"].to_numpy()
            row_labels = pc.index_in(rows["label"], labels).fill_null(-1).to_numpy()
            min_scores, max_scores = top_k.limits(np.arange(len(block)))
            min_cosines = bucket.least_cosines(anchors.lengths, min_scores)
            active_idx = np.flatnonzero(min_cosines <= 1)
            for start in range(0, len(active_idx), _ANCHORS_PER_STEP):
                chunk_idx = active_idx[start : start + _ANCHORS_PER_STEP]
                chunk_anchors = anchors.take(chunk_idx)
                candidates = bucket.candidates(
                    chunk_anchors, focus_coords[chunk_idx], min_cosines[chunk_idx]
                )
                candidates &= (
                    anchor_labels[chunk_idx, None] == row_labels
                ) == self.same_label
                score_bounds = min_scores[chunk_idx], max_scores[chunk_idx]
                anchor_idx, row_idx, scores = bucket.verified(
                    chunk_anchors, candidates, *score_bounds
                )
                not_self = anchor_ids[chunk_idx[anchor_idx]] != row_ids[row_idx]
                top_k.admit(
                    chunk_idx[anchor_idx[not_self]],
                    row_ids[row_idx[not_self]],
                    scores[not_self],
                )

        anchor_idx, band_idx, _ = filled_slots = np.nonzero(top_k.scores != NO_SCORE)
        output_cols = [
            block["anchor"].take(anchor_idx),
            band_idx,
            top_k.ids[filled_slots],
            top_k.scores[filled_slots],
        ]
        yield pa.record_batch(output_cols, names=["anchor", "band", "vec_id", "score"])


def _length_buckets(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into buckets of consecutive rows, with fewer rows at higher dimensions."""
    bucket_size = min(_BUCKET_ROWS, max(_BUCKET_COMPONENTS // dimensions, 1))
    for batch in batches:
        yield from (
            batch.slice(offset, bucket_size)
            for offset in range(0, len(batch), bucket_size)
        )


def _band_limits(bands: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's band floors and ceilings, padded to equal width with empty bands."""
    band_counts = pc.list_value_length(bands).to_numpy()
    ceilings = np.zeros((len(band_counts), band_counts.max()), np.int64)
    floors = ceilings + 1
    (
        floors[arrays.expand_row_indices(band_counts)],
        ceilings[arrays.expand_row_indices(band_counts)],
    ) = bands.flatten().flatten()
    return floors, ceilings


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Quantize valid rows, sort each partition by descending length and assign ``anchor`` keys."""
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    quantized = embeddings.filter(
        isnotnull("vec_id") & isnotnull("label") & is_finite
    ).select(
        col("vec_id").cast("long"),
        "label",
        transform(components, lambda x: F.floor(x * scale)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    squared_length = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    sorted_by_length = quantized.withColumn(
        "squared", squared_length
    ).sortWithinPartitions(desc("squared"))
    anchor_key = when(col("is_anchor"), monotonically_increasing_id())
    return sorted_by_length.withColumn("anchor", anchor_key).drop("is_anchor")


def _split_anchor_blocks(anchors: DataFrame, block_size: int) -> Iterator[DataFrame]:
    """Split materialized anchors into contiguous key ranges of at most ``block_size`` anchors.

    Anchor keys increase sequentially within a partition, so there is roughly one run per partition.
    """
    run_counts = anchors.groupBy(
        F.floor(col("anchor") / block_size).alias("run")
    ).count()
    ranges, remaining_capacity = [], 0
    for run, count in sorted(run_counts.collect()):
        if count > remaining_capacity:
            ranges.append([run * block_size, None])
            remaining_capacity = block_size
        ranges[-1][1] = (run + 1) * block_size - 1
        remaining_capacity -= count
    return (anchors.filter(col("anchor").between(*bounds)) for bounds in ranges)


def _find_top_k_rows(
    quantized: DataFrame, block: DataFrame, **search_options: int | bool
) -> DataFrame:
    """Return the top-k rows and their ``rank`` for each anchor in a block and its ``bands``."""
    anchors = block.select("anchor", "vec_id", "label", "vector", "bands").toArrow()
    if not len(anchors):
        return quantized.sparkSession.createDataFrame(
            [], f"{_CANDIDATES_SCHEMA}, rank int"
        )
    broadcast_anchors = quantized.sparkSession.sparkContext.broadcast(
        anchors.combine_chunks().to_batches()[0]
    )
    search = _TopKSearch(
        broadcast_anchors,
        pc.max(pc.list_value_length(anchors["vector"])).as_py() or 1,
        **search_options,
    )
    # Components beyond the anchors' dimensions are multiplied by zero, so they affect no score.
    truncated_vector = F.slice("vector", 1, search.dimensions).alias("vector")
    candidates = quantized.select("vec_id", "label", truncated_vector).mapInArrow(
        lambda batches: search(batches), _CANDIDATES_SCHEMA
    )
    rank_window = Window.partitionBy("anchor", "band").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    top_k = store(ranked.filter(col("rank") <= search.count))
    broadcast_anchors.destroy()
    return top_k


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    block_components: int = 1 << 22,
) -> DataFrame:
    """Find each anchor's top ``positives`` and the top ``negatives`` scoring just below each one.

    ``embeddings`` requires an integer ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    predicate on its rows. Each component is quantized to ``floor(scale * x)``, and a row's score
    is its exact inner product with the anchor. Rows rank by highest score, then lowest id.
    Positives share the anchor's label. A positive's negatives have a different label and score
    between ``least_percent`` and 100 percent of its score, so a positive that scores below zero
    has none. At most ``block_components`` anchor components are broadcast at once; this setting
    does not affect the result.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``; no other column is read or returned. Rows with a null id, label or
    vector, or a null or non-finite component, are dropped. Shorter and empty vectors are
    zero-padded. High-dimensional vectors are scored in full, using smaller buckets if they are
    anchors. Duplicate rows count separately, but no row is paired with an anchor that has the same
    id. Empty input produces empty output. Raises ``ValueError`` if a vector's length is too large
    for exact scores (about 9e7 after scaling).
    """
    quantized = store(_quantize_embeddings(embeddings, is_anchor, scale))
    anchor_dimensions = when(isnotnull("anchor"), size("vector"))
    dimensions, max_squared_length = quantized.agg(
        F.max(anchor_dimensions), F.max("squared")
    ).first()
    if (max_squared_length or 0) >= MAX_SQUARED_LENGTH:
        raise ValueError(
            f"scores cannot be exact at the scale {scale}; choose a lower one"
        )
    dimensions = dimensions or 1

    def build_band(floor: Column, ceiling: Column) -> Column:
        return struct(floor.alias("floor"), ceiling.alias("ceiling"))

    def build_negative_band(positive: Column) -> Column:
        scaled_score = positive["score"] * least_percent
        rounded_up = call_function(
            "div", scaled_score + pmod(-scaled_score, lit(100)), lit(100)
        )
        # Clamp to 0 so the band for a small negative score stays empty despite rounding.
        return build_band(greatest(rounded_up, lit(0)), positive["score"])

    def mine_triplets(block: DataFrame) -> DataFrame:
        with_unbounded_band = block.withColumn(
            "bands", array(build_band(lit(NO_SCORE), lit(-NO_SCORE)))
        )
        top_positives = _find_top_k_rows(
            quantized, with_unbounded_band, count=positives, same_label=True
        )
        sorted_positives = sort_array(collect_list(struct("rank", "vec_id", "score")))
        with_positives = block.join(
            top_positives.groupBy("anchor").agg(sorted_positives.alias("positives")),
            "anchor",
        )
        with_negative_bands = with_positives.withColumn(
            "bands", transform("positives", build_negative_band)
        )
        top_negatives = _find_top_k_rows(
            quantized, with_negative_bands, count=negatives, same_label=False
        )
        anchor_positives = with_positives.select(
            "anchor", col("vec_id").alias("anchor_id"), "positives"
        )
        positive = get("positives", col("band").cast("int"))
        return top_negatives.join(anchor_positives, "anchor").select(
            "anchor_id",
            positive["vec_id"].alias("positive_id"),
            "rank",
            col("vec_id").alias("negative_id"),
            positive["score"].alias("positive_score"),
            col("score").alias("negative_score"),
        )

    anchors = quantized.filter(isnotnull("anchor"))
    block_size = max(block_components // (dimensions + _ANCHOR_WEIGHT), 1)
    block_results = [
        store(mine_triplets(block))
        for block in _split_anchor_blocks(anchors, block_size)
    ]
    return (
        reduce(DataFrame.union, block_results)
        if block_results
        else mine_triplets(anchors)
    )
