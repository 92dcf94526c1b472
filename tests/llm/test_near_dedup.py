"""Test near-duplicate grouping against an all-pairs comparison, and the sketches' Jaccard estimates."""

import re
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm import corpus
from tillwatch.llm import arrays, hyperminhash, near_dedup
from tillwatch.llm.hyperminhash import ShingleSets
from tillwatch.llm.near_dedup import group_near_duplicates


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    labels = np.arange(len(rows))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            labels[labels == labels[right]] = labels[left]

    def get_min_doc_id(label: int) -> int | None:
        ids = (rows[member][0] for member in np.flatnonzero(labels == label))
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (row[0], len(shingle_set), get_min_doc_id(label))
        for row, shingle_set, label in zip(rows, sets, labels)
    ]


def edited(rng, words: list[str], n_edits: int) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited_words[index] = f"edit{rng.randrange(10**9)}"
    return edited_words


def assert_matches_brute_force(spark, rows: list[tuple], width: int, **options) -> list:
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    actual = group_near_duplicates(docs, width, **options).collect()
    corpus.assert_conflicting_columns_preserved(actual)
    groups = [(row.doc_id, row.n_shingles, row.component_id) for row in actual]
    assert_same_rows(groups, brute_force(rows, width))
    return actual


@pytest.mark.parametrize("width", [2, 5])
def test_groups_exact_transitive_and_borderline_duplicates(spark, rng, width):
    texts = [corpus.words(rng, 120)]
    for _ in range(25):
        texts.append(edited(rng, texts[-1], 2))
    for size in range(1, 40):
        base = corpus.words(rng, 5 * size + width - 1)
        texts += [base, base[: 4 * size + width - 1 - size % 2]]
    texts += [["One"], ["oNE"], ["one", "one"], ["É"], ["é"], *[texts[30]] * 20]
    rng.shuffle(texts)
    rows = [
        *enumerate(map(" ".join, texts)),
        *corpus.edge_case_rows(rng),
        (None, " ".join(texts[0])),
    ]
    actual = assert_matches_brute_force(spark, rows, width)
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_small_tiles_preserve_connectivity_of_large_sparse_group(spark, rng):
    base = corpus.words(rng, 100)
    texts = [edited(rng, base, rng.choice([1, 2, 3, 5, 6, 8])) for _ in range(150)]
    for _ in range(25):
        outlier = edited(rng, base, 9)
        texts += [outlier, edited(rng, outlier, 4)]
    rng.shuffle(texts)
    actual = assert_matches_brute_force(
        spark, [*enumerate(map(" ".join, texts))], 2, tile_shingles=4_000
    )
    assert 25 < sum(row.kept for row in actual) < 120


def test_prunes_templated_page_comparisons_without_missing_duplicates(
    spark, rng, monkeypatch
):
    template = [f"t{n}" for n in range(150)]
    assignment_counts = []
    original_assign = near_dedup._remaining_seats
    texts = [template + [f"own{page}x{n}" for n in range(50)] for page in range(400)]
    texts += [edited(rng, text, rng.randint(6, 14)) for text in texts[:40]]
    texts += [template + texts[page][150:165] for page in range(40, 45)]

    def assign_and_count(*args):
        assignments = original_assign(*args)
        assignment_counts.append(assignments.count())
        return assignments

    monkeypatch.setattr(near_dedup, "_remaining_seats", assign_and_count)
    actual = assert_matches_brute_force(
        spark, [*enumerate(map(" ".join, texts))], 2, tile_shingles=5_000
    )
    assert 395 < sum(row.kept for row in actual) < 430
    # Comparing all pairs of these 40 tiles would take 18,000 document assignments.
    assert 0 < sum(assignment_counts) < 300


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "alone")]])
def test_keeps_all_rows_when_there_are_no_duplicates(spark, rows):
    actual = group_near_duplicates(corpus.create_documents_df(spark, rows)).collect()
    assert sorted((row.component_id, row.kept) for row in actual) == [
        (i, True) for i, _ in rows
    ]


@pytest.mark.parametrize(
    ("size", "shared"), [(30, 20), (1_000, 890), (50_000, 25_000), (9_000, 0)]
)
def test_jaccard_estimates_are_unbiased(size, shared):
    estimates = []
    for trial in range(60):
        hashes = arrays.mix64(np.arange(2 * size - shared) + trial * 10**6)
        sets = ShingleSets(
            np.append(hashes[:size], hashes[-size:]), np.array([0, size, 2 * size])
        )
        registers = sets.registers()
        probs = hyperminhash.leading_zero_probabilities(sets.sizes())
        estimate, _ = hyperminhash.estimate_jaccard(
            registers[0], probs[0], registers[1:], probs[1:]
        )
        estimates.append(estimate[0])
    tolerance = 0.012 if shared else 0.0004
    assert np.mean(estimates) == pytest.approx(
        shared / (2 * size - shared), abs=tolerance
    )


def test_empty_buckets_do_not_cause_band_key_collisions_for_short_texts():
    sets = ShingleSets(arrays.mix64(np.arange(1, 601)), np.arange(0, 601, 3))
    keys = hyperminhash.band_keys(sets.registers(), hyperminhash.band_width(0.8, 1e-5))
    assert keys.shape == (200, 42) and len(np.unique(keys)) == keys.size
