"""Test line deduplication against a brute-force count. All texts are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.compare import assert_same_rows
from tests.llm import corpus
from tests.test_query_plans import capture_executed_plans, find_plan_nodes
from tillwatch.llm import line_dedup
from tillwatch.llm.line_dedup import drop_repeated_lines, build_duplicate_filter

NOTICE = "All rights are reserved here."


def brute_force(
    rows, min_chars=20, min_documents=3, highest_id_keeps=False
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for key in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line[key].append(doc_id)
    canonical_ids = {
        key: (max if highest_id_keeps else min)(set(ids) - {None}, default=None)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= min_chars and len(ids) >= min_documents
    }
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep_mask = [
            canonical_ids.get(normalize(line), doc_id) == doc_id for line in lines
        ]
        dropped = [index for index, keep in enumerate(keep_mask) if not keep]
        kept_text = "\n".join(line for line, keep in zip(lines, keep_mask) if keep)
        expected.append((doc_id, len(lines), dropped, kept_text))
    return expected


def assert_matches_brute_force(
    spark, rows, max_filter_bytes=1 << 20, **options
) -> list[tuple]:
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    docs = docs.withColumns({"n_lines": lit("old"), "spared": lit(1), "key": lit(2)})
    actual = drop_repeated_lines(
        docs, max_filter_bytes=max_filter_bytes, **options
    ).collect()
    corpus.assert_conflicting_columns_preserved(actual)
    expected = brute_force(rows, **options)
    assert_same_rows(
        [(r.doc_id, r.n_lines, r.dropped_lines, r.kept_text) for r in actual], expected
    )
    return expected


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"highest_id_keeps": True},
        {"min_chars": 0, "min_documents": 2},
        {"min_documents": 6, "max_filter_bytes": 8},
    ],
)
def test_matches_brute_force_regardless_of_filter_size(spark, rng, options):
    line_pool = [
        corpus.random_text(rng, rng.randint(1, 8), rng.choice(corpus.LANGUAGES))
        for _ in range(200)
    ]

    def random_line() -> str:
        text = rng.choice([rng.choice(line_pool), corpus.random_text(rng, 6), ""])
        return (
            rng.choice(["", " \t"])
            + rng.choice([text, text.upper()])
            + rng.choice(["", "\r"])
        )

    rows = [
        (n, "\n".join(random_line() for _ in range(rng.randrange(15))))
        for n in range(400)
    ]
    rows += [
        *corpus.edge_case_rows(rng),
        (None, "\n".join(line_pool[:50])),
        (400, f"{line_pool[0]}\n" * 50_000),
    ]
    assert any(
        dropped
        for _, _, dropped, _ in assert_matches_brute_force(spark, rows, **options)
    )


def test_thresholds_count_code_points_and_distinct_documents(spark):
    short, long = "é" * 19, "é" * 20
    rare_line = "Only two documents say this."
    texts = [
        f"{short}\n{long}\n{long}\n{rare_line}\n{rare_line}",
        f"{short}\n {long}\x0b\n{rare_line}",
        f"{long}\n{short}\n{long}\xa0\n{long.upper()}\n{long}\n",
    ]
    expected = assert_matches_brute_force(spark, list(enumerate(texts)))
    assert [dropped for _, _, dropped, _ in expected] == [[], [1], [0, 4]]


def test_keeps_line_once_when_lowest_id_is_tied(spark):
    docs = corpus.create_documents_df(
        spark, [(1, f"{NOTICE}\n{suffix}") for suffix in "abc"]
    )
    assert (
        drop_repeated_lines(docs).filter(col("kept_text").contains(NOTICE)).count() == 1
    )


def test_empty_input(spark):
    assert drop_repeated_lines(corpus.create_documents_df(spark, [])).collect() == []


def test_hot_line_uses_partial_window_limit_before_shuffle(spark):
    docs = corpus.create_documents_df(
        spark, [(n, f"{n}\n{NOTICE}") for n in range(5_000)]
    )
    plans = capture_executed_plans(spark, lambda: drop_repeated_lines(docs))
    assert any(
        "Partial" in node
        for plan in plans
        for node in find_plan_nodes(plan, "WindowGroupLimit")
    )
    assert drop_repeated_lines(docs).filter("kept_text = text").first().doc_id == 0


def test_sharded_filter_contains_all_duplicates_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_LINES_PER_SHARD", 25_000)
    ids = spark.range(100_000).union(spark.range(5_000))
    hashes = ids.select(xxhash64("id").alias("hash"))
    duplicate_filter = build_duplicate_filter(hashes, max_bytes=1 << 20)
    matches = duplicate_filter.holds(hashes.toArrow()["hash"].to_numpy()[:100_000])
    assert (
        len(duplicate_filter.words) == 5
        and matches[:5_000].all()
        and np.mean(matches[5_000:]) < 0.01
    )
    assert build_duplicate_filter(hashes, max_bytes=100).words.nbytes <= 100
