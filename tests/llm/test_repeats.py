"""Test byte- and word-level substring deduplication against a brute-force count of all windows."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm import corpus
from tillwatch.llm import arrays
from tillwatch.llm.string_sort import SortedStrings, multikey_quicksort
from tillwatch.llm.substring_dedup import difference_cover, remove_repeated_words
from tillwatch.llm.suffix_dedup import remove_repeated_bytes


def duplicate_window_masks(sequences: list, width: int) -> list[list[bool]]:
    """Return a mask per sequence marking the items covered by a window that occurs more than once."""
    windows = [
        [seq[i : i + width] for i in range(len(seq) - width + 1)] for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    masks = [[False] * len(seq) for seq in sequences]
    for seq_windows, mask in zip(windows, masks):
        for i, window in enumerate(seq_windows):
            if counts[window] > 1:
                mask[i : i + width] = [True] * width
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        [*indices]
        for masked, indices in groupby(range(len(mask)), mask.__getitem__)
        if masked
    )
    return [(indices[0], indices[-1] + 1) for indices in runs]


def assert_byte_dedup_matches(spark, rows: list[tuple], length: int, **options) -> None:
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    actual = remove_repeated_bytes(docs, length, **options).collect()
    corpus.assert_conflicting_columns_preserved(actual)
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (
            row[0],
            sum(mask),
            mask_to_spans(mask),
            bytes(b for b, masked in zip(text, mask) if not masked),
        )
        for row, text, mask in zip(rows, texts, duplicate_window_masks(texts, length))
    ]
    assert_same_rows(
        [
            (r.doc_id, r.n_removed, [*map(tuple, r.removed_spans)], r.kept_bytes)
            for r in actual
        ],
        expected,
    )


@pytest.mark.parametrize(
    ("length", "alphabet"), [(200, "ab é\0"), (13, "ab\0"), (2, "abcdéf😀")]
)
def test_byte_dedup_matches_brute_force(spark, rng, length, alphabet):
    texts = [
        "".join(text)
        for text in corpus.random_overlapping_sequences(
            rng, [*alphabet], 150, 3 * length
        )
    ]
    periodic = [
        "x" * length,
        "y" * (length + 1),
        "z" * 3000,
        "pq" * length,
        "rst" * (length // 3),
    ]
    assert_byte_dedup_matches(
        spark, [*enumerate(texts + periodic), *corpus.edge_case_rows(rng)], length
    )


def test_byte_dedup_handles_bucket_boundaries_inside_common_passage(spark, rng):
    passage = corpus.random_text(rng, 60)[:193]

    def random_padding() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(12)))

    texts = [random_padding() + passage + random_padding() for _ in range(120)]
    assert len({any(mask) for mask in duplicate_window_masks(texts, 200)}) == 2
    assert_byte_dedup_matches(spark, [*enumerate(texts)], 200, bucket_suffixes=5)


def test_matches_do_not_cross_documents_or_split_characters(spark):
    rows = [(1, "éabcdefé"), (2, "©abcdefè"), (3, "uvw"), (4, "xyz"), (5, "uvwxyz")]
    result = remove_repeated_bytes(
        corpus.create_documents_df(spark, rows), 6, whole_characters=True
    )
    text_by_id = {row.doc_id: row.kept_bytes.decode() for row in result.collect()}
    assert text_by_id == {1: "", 2: "", 3: "uvw", 4: "xyz", 5: "uvwxyz"}


@pytest.mark.parametrize("window", [35, 50, 6, 2])
def test_word_dedup_matches_brute_force(spark, rng, window):
    vocabulary = ["a", "A", "é", "a b", "long" * 9, "long" * 8 + "lonG"]
    sequences = corpus.random_overlapping_sequences(rng, vocabulary, 150, 3 * window)
    for offset in range(32):
        passage = corpus.words(rng, window - offset % 5 // 4)
        sequences += [
            passage,
            corpus.words(rng, offset) + passage + corpus.words(rng, offset % 3),
        ]
    sequences += [["x"] * window, ["y"] * (window + 1)]
    texts = [
        "".join(w + rng.choice([" ", " ", "\n", "\t\r "]) for w in seq)
        for seq in sequences
    ]
    rows = [*enumerate(texts), *corpus.edge_case_rows(rng)]

    def split_words(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^ \t-\r]+", text or ""))

    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    actual = remove_repeated_words(docs, window).collect()
    corpus.assert_conflicting_columns_preserved(actual)
    words = [split_words(text) for _, text in rows]
    assert_same_rows(
        [
            (
                r.doc_id,
                r.n_words,
                r.n_removed,
                [*map(tuple, r.removed_spans)],
                *split_words(r.kept_text),
            )
            for r in actual
        ],
        [
            (
                row[0],
                len(seq),
                sum(mask),
                mask_to_spans(mask),
                *(w for w, masked in zip(seq, mask) if not masked),
            )
            for row, seq, mask in zip(
                rows, words, duplicate_window_masks(words, window)
            )
        ],
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
@pytest.mark.parametrize("rows", [[], [("only", None)]])
def test_removes_nothing_from_empty_or_null_input(spark, remove, rows):
    actual = remove(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [(row.doc_id, row.n_removed) for row in actual] == [
        (doc_id, 0) for doc_id, _ in rows
    ]


def test_difference_covers_have_minimum_size():
    assert [len(difference_cover(period)) for period in (1, 3, 7, 13, 21, 31)] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_multikey_quicksort(count):
    symbols = np.random.default_rng(count).integers(3, size=(count, 6))
    assert symbols[multikey_quicksort(symbols)].tolist() == sorted(symbols.tolist())


def test_zero_bytes_are_not_treated_as_padding():
    strings = [
        bytes(random.Random(seed).choices(b"\0\xff", k=seed % 19))
        for seed in range(300)
    ]
    class_ids = SortedStrings.of(pa.array(strings)).classes(9)
    prefix_classes = [
        (text[:9], class_id)
        for text, class_id in zip(strings, class_ids)
        if len(text) >= 9
    ]
    assert (
        len(set(prefix_classes))
        == len(dict(prefix_classes))
        == len({n for _, n in prefix_classes})
    )


def test_64_bit_hash_collision_does_not_remove_distinct_windows(spark):
    # A Thue-Morse sequence and its complement collide under every polynomial hash modulo 2 ** 64.
    width = 2_048
    colliding_pair = [
        ["ab"[(n.bit_count() + flip) % 2] for n in range(width)] for flip in (0, 1)
    ]
    words = arrays.Texts.of(pa.array(map(" ".join, colliding_pair))).words(
        arrays.build_translation_table()
    )
    assert len(set(arrays.window_hashes(words.hashes(), words.bounds[:-1], width))) == 1

    # Near duplicates give both sequences a shared anchor, so that the two windows are compared.
    texts = [*colliding_pair, *([*seq[:-1], "c"] for seq in colliding_pair)]
    docs = corpus.create_documents_df(spark, [*enumerate(map(" ".join, texts))])
    assert [row.n_removed for row in remove_repeated_words(docs, width).collect()] == [
        0
    ] * 4
