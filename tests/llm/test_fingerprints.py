"""Test fingerprints against the exact Jaccard similarity of LZ78 phrase sets."""

import numpy as np
from pyspark.sql.functions import col

from tests.llm import corpus
from tillwatch.llm.fingerprints import fingerprint, estimate_similarity, lz78_phrases


def exact_jaccard(left: str, right: str) -> float:
    left_phrases = lz78_phrases(left.encode())
    right_phrases = lz78_phrases(right.encode())
    return len(left_phrases & right_phrases) / len(left_phrases | right_phrases)


def estimate_similarities(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similarity = estimate_similarity(fingerprint(col("one")), fingerprint(col("other")))
    return [value for (value,) in pairs_df.select(similarity).collect()]


def test_lz78_emits_shortest_unseen_phrases():
    expected = [b"a", b"b", b"ab", b"aba", b"\0", b"\0\0"]
    assert lz78_phrases(b"abababa\0\0\0a") == {
        int.from_bytes(b"\1" + phrase, "big") for phrase in expected
    }


def test_fingerprints_match_reference_implementation(spark, rng):
    def compute_reference_fingerprint(text: str) -> bytes:
        data = text.encode()
        phrases = set()
        start = 0
        hashes = set()
        for end in range(1, len(data) + 1):
            if data[start:end] not in phrases:
                phrases.add(data[start:end])
                start = end
        for phrase in phrases:
            value = int.from_bytes(b"\1" + phrase, "big") % (2**61 - 1)
            value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
            value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
            hashes.add((value ^ value >> 31) >> 32)
        return b"".join(value.to_bytes(4, "big") for value in sorted(hashes)[:128])

    texts = [
        "",
        "a",
        "a" * 5_000,
        *(corpus.random_text(rng, 900, lang) for lang in corpus.LANGUAGES),
    ]
    result = corpus.create_documents_df(spark, [*enumerate(texts)]).select(
        fingerprint(col("text"))
    )
    assert [value for (value,) in result.collect()] == [
        *map(compute_reference_fingerprint, texts)
    ]


def test_similarity_is_exact_for_null_empty_and_short_texts(spark):
    pairs = [
        (None, None),
        (None, ""),
        ("", "a"),
        ("é😀", "é😀"),
        ("abc", "abd"),
        ("abc", "xyz"),
    ]
    assert estimate_similarities(spark, pairs) == [1, 1, 0, 1, 0.5, 0]
    assert estimate_similarities(spark, []) == []


def test_similarity_approximates_jaccard_without_truncating_long_texts(spark, rng):
    pairs = []
    for size in (300, 3_000, 30_000):
        text, other = corpus.random_text(rng, size), corpus.random_text(rng, size, "de")
        offsets = (len(text) * tenths // 10 for tenths in range(11))
        pairs += [
            (text, text[:offset] + other[offset : len(text)]) for offset in offsets
        ]
    errors = np.array(estimate_similarities(spark, pairs)) - [
        exact_jaccard(*pair) for pair in pairs
    ]
    assert abs(errors).max() < 0.15 and abs(errors.mean()) < 0.04
