"""Test benchmark decontamination against a brute-force sliding-window comparison."""

import math
import re
from fractions import Fraction

import pytest

from tests.compare import assert_same_rows
from tests.conftest import settings
from tests.llm import corpus
from tests.test_query_plans import capture_executed_plans, find_plan_nodes
from tests.test_skew import NO_AQE_CONF
from tillwatch.llm.decontamination import find_benchmark_passages

BENCHMARK_SCHEMA = "item_id long, text string"


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text: str | None, items: list[tuple], containment: Fraction) -> tuple:
    words = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        if set(item_words).isdisjoint(words):
            continue
        width = min(len(item_words), 10)
        n = min(width, 3)
        offsets = range(width - n + 1)
        min_matches = math.ceil(containment * len(offsets))
        for item_start in range(len(item_words) - width + 1):
            for start in range(len(words) - width + 1):
                doc_span, item_span = (
                    words[start : start + width],
                    item_words[item_start : item_start + width],
                )
                if (
                    sum(doc_span[i : i + n] == item_span[i : i + n] for i in offsets)
                    >= min_matches
                ):
                    hit_positions.update(range(start, start + width))
                    item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(item_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    ("containment", "block_bytes"), [("1", 1 << 20), ("1/2", 100_000)]
)
def test_passages_match_brute_force(spark, rng, containment, block_bytes):
    sequences = corpus.random_overlapping_sequences(
        rng, ["a", "A", "b", "É", "é", "7", "z z"], 50, 26
    )
    texts = [
        "".join(w + rng.choice([" ", ", ", "_", "\n"]) for w in seq)
        for seq in sequences
    ]
    items = [*enumerate(texts[::8]), (2, texts[9]), (None, texts[17]), (10, texts[0])]
    items += [
        (20, None),
        (21, " ?! "),
        (22, "Solo"),
        (23, "7 7"),
        (24, "b b a é"),
        (24, "b b a é"),
    ]
    rows = [
        *enumerate(texts),
        (70, "SOLO."),
        (71, "solos"),
        *corpus.edge_case_rows(rng),
    ]
    rows += [(100 + code, f"solo{chr(code)}solo") for code in range(260)]

    result = find_benchmark_passages(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows)),
        corpus.with_conflicting_columns(spark.createDataFrame(items, BENCHMARK_SCHEMA)),
        containment=float(Fraction(containment)),
        block_bytes=block_bytes,
    ).collect()
    corpus.assert_conflicting_columns_preserved(result)
    assert_same_rows(
        [
            (r.doc_id, r.n_words, r.hit_words, r.item_ids, r.contaminated)
            for r in result
        ],
        [
            (doc_id, *brute_force(text, items, Fraction(containment)))
            for doc_id, text in rows
        ],
    )


def test_no_plan_broadcasts_more_than_one_block(spark, rng):
    rows = [(doc_id, corpus.random_text(rng, 30)) for doc_id in range(10)]
    docs = corpus.create_documents_df(spark, rows)
    benchmark = spark.createDataFrame(rows, BENCHMARK_SCHEMA)

    def run() -> None:
        result = find_benchmark_passages(
            docs, benchmark, window=30, block_bytes=8_000
        ).collect()
        assert [row.item_ids for row in result] == [[row.doc_id] for row in result]

    with settings(spark, NO_AQE_CONF):
        broadcasts = [
            len(find_plan_nodes(plan, "BroadcastExchange"))
            for plan in capture_executed_plans(spark, run)
        ]
    assert max(broadcasts) == 1 and sum(broadcasts) > 2


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_tables(spark, rows, items):
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    result = find_benchmark_passages(
        corpus.create_documents_df(spark, rows), benchmark
    ).collect()
    assert [row.contaminated for row in result] == [False] * len(rows)
