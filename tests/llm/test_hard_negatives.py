"""Test hard-negative mining against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tillwatch.llm.coordinate_pruning import LengthBucket, Vectors
from tillwatch.llm.hard_negatives import mine_hard_negatives

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force(
    rows, every, positives=5, negatives=5, least_percent=80, scale=256
) -> list[tuple]:
    points = [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        point for point in points if point[0] % every == 0
    ):
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in points
            if vec_id != anchor_id
        )
        scored = [
            (vec_id, -negated, same_label) for negated, vec_id, same_label in ranked
        ]
        for positive_id, pos_score, _ in [row for row in scored if row[2]][:positives]:
            candidates = (row for row in scored if not row[2])
            in_margin = [
                row
                for row in candidates
                if least_percent * pos_score <= 100 * row[1] <= 100 * pos_score
            ]
            for rank, (negative_id, neg_score, _) in enumerate(
                in_margin[:negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, pos_score, neg_score)
                )
    return triplets


def assert_matches_brute_force(
    spark, rows, every, block_components=1 << 20, **options
) -> list[tuple]:
    conflicting_cols = {
        name: lit("old") for name in ("anchor", "vector", "rank", "score", "is_anchor")
    }
    df = (
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
        .coalesce(2)
        .withColumns(conflicting_cols)
    )
    is_anchor = col("vec_id") % every == 0
    result = mine_hard_negatives(
        df, is_anchor, block_components=block_components, **options
    )
    expected = brute_force(rows, every, **options)
    assert_same_rows(result.collect(), expected)
    return expected


def test_handles_varying_norms_across_buckets_and_blocks(spark, rng):
    def make_vector() -> list[float]:
        magnitude = rng.lognormvariate(0, 0.7)
        return [magnitude * rng.gauss(0, 1) for _ in range(6)]

    rows = [(vec_id, make_vector(), rng.choice("abc")) for vec_id in range(9_000)]
    assert (
        len(
            assert_matches_brute_force(spark, rows, every=100, block_components=70 * 50)
        )
        > 1_000
    )


def test_handles_ties_duplicates_zero_vectors_and_invalid_rows(spark, rng):
    def make_vector() -> list[float]:
        values = [float(rng.randint(-2, 2)) for _ in range(rng.choice([3, 3, 3, 2, 0]))]
        return rng.choice([values, values, [1.0, 1.0, 1.0]])

    rows = [
        (n, make_vector(), rng.choice("aab" if n % 5 else "cdefgh")) for n in range(300)
    ]
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf, 1.0], [-math.inf]]
    rows += [(303 + 3 * n, vector, "a") for n, vector in enumerate(invalid_vectors)]
    rows += [
        (None, [9.0], "a"),
        (402, [9.0], None),
        (405, [1.0] * 500, "alone"),
        *rows[:7],
    ]
    assert assert_matches_brute_force(
        spark, rows, every=3, positives=8, negatives=3, least_percent=50, scale=1
    )


def test_high_dimensional_vector_does_not_pad_other_vectors(spark, rng):
    rows = [
        (n, [rng.gauss(0, 1) for _ in range(4)], rng.choice("ab")) for n in range(5_000)
    ]
    rows.append((5_001, [3.0] * 500_000, "a"))
    assert any(
        5_001 in (triplet[1], triplet[3])
        for triplet in assert_matches_brute_force(spark, rows, every=50)
    )


def test_high_dimensional_anchors_are_scored_on_all_components(spark, rng):
    def make_vector(last: float) -> list[float]:
        return [1.0, *[0.0] * 100_000, last]

    rows = [(n, [rng.gauss(0, 1)], rng.choice("ab")) for n in range(3, 90)]
    rows += [
        (0, make_vector(10.0), "a"),
        (1, make_vector(10.0), "a"),
        (2, make_vector(9.0), "b"),
    ]
    assert (0, 1, 1, 2, 101, 91) in assert_matches_brute_force(
        spark, rows, every=50, scale=1
    )


def test_positive_scoring_below_zero_has_no_hard_negatives(spark):
    rows = [
        (0, [1.0], "a"),
        (1, [-1.0], "a"),
        (2, [-1.0], "b"),
        (3, [0.0], "a"),
        (4, [0.5], "b"),
    ]
    assert assert_matches_brute_force(spark, rows, every=10, scale=1) == [
        (0, 3, 1, 4, 0, 0)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a")], [(0, [1.0], "a"), (1, [1.0], "b")]]
)
def test_returns_empty_without_rows_anchors_or_positives(spark, rows):
    assert assert_matches_brute_force(spark, rows, every=10) == []


def test_rejects_norms_too_large_for_exact_scores(spark):
    with pytest.raises(ValueError, match="cannot be exact"):
        mine_hard_negatives(
            spark.createDataFrame([(0, [1e30], "a")], EMBEDDINGS_SCHEMA), lit(True)
        )


@pytest.mark.parametrize(
    ("cosine", "most_candidates"), [(0.9, 0.15), (0.2, 1), (-0.5, 1)]
)
def test_coordinate_pruning_reduces_candidates_with_full_recall(
    cosine, most_candidates
):
    samples = np.random.default_rng(0).normal(size=(2_000, 8))
    quantized = np.floor(
        256 * samples / np.linalg.norm(samples, axis=1, keepdims=True)
    ).tolist()
    vectors = Vectors.of(pa.array(quantized), 8)
    anchors = vectors.take(slice(100))
    bucket = LengthBucket(vectors)
    thresholds = np.full(100, int(cosine * 256**2))
    min_cosines = bucket.least_cosines(anchors.lengths, thresholds)
    candidates = bucket.candidates(anchors, anchors.focus(), min_cosines)
    assert candidates[anchors.values @ vectors.values.T >= thresholds[:, None]].all()
    assert candidates.mean() <= most_candidates
    assert (bucket.least_cosines(anchors.lengths, np.full(100, 2 * 256**2)) > 1).all()
