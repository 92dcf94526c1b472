"""Test the corpus queries on the sample tables."""

import re
from hashlib import sha256
from html import unescape

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, connect
from tests.llm.test_repeats import duplicate_window_masks, mask_to_spans
from tillwatch.llm import queries, sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def fetch(data_dir: str, statement: str) -> list[tuple]:
    return connect(data_dir).sql(statement).fetchall()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_words, sql.REPEATED_WORDS),
        (queries.repeated_lines, sql.REPEATED_LINES),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=[
        "repeated_words",
        "repeated_lines",
        "benchmark_overlap",
        "near_duplicate_groups",
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    result = query(spark, data_dir)
    expected = connect(data_dir).sql(statement)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def test_repeated_bytes_matches_brute_force(spark, sample_dir):
    ids, texts = zip(*fetch(sample_dir, "SELECT doc_id, encode(text) FROM documents"))
    expected = []
    for doc_id, text, mask in zip(ids, texts, duplicate_window_masks(texts, 200)):
        kept_bytes = bytes(byte for byte, masked in zip(text, mask) if not masked)
        expected.append(
            (
                doc_id,
                len(text),
                sum(mask),
                len(mask_to_spans(mask)),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_bytes(spark, sample_dir).collect(), expected)


def test_bpe_round_trip(spark, sample_dir, word_bpe):
    tokenizer = Tokenizer.from_file(word_bpe)
    expected = []
    for doc_id, text in fetch(sample_dir, "SELECT doc_id, text FROM documents"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir).collect(), expected)


def test_language_accuracy_on_held_out_data(spark, data_dir):
    labels = dict(fetch(data_dir, "SELECT doc_id, lang FROM documents"))
    predictions = queries.languages(spark, data_dir).filter("held_out").collect()
    assert len(predictions) > 200
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) >= 0.99


def test_toxicity_precision_and_recall_on_held_out_data(spark, data_dir):
    labels = dict(fetch(data_dir, "SELECT doc_id, toxic FROM labels"))
    predictions = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    labelled = [
        (row.predicted, labels[row.doc_id])
        for row in predictions
        if row.doc_id in labels
    ]
    predicted, toxic = np.array(labelled).T
    assert toxic[predicted == 1].mean() >= 0.9 and predicted[toxic == 1].mean() >= 0.7


def test_page_texts_match_article_content(spark, data_dir):
    def extract_article(html: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    pages = fetch(data_dir, "SELECT page_id, url, html FROM pages")
    assert_same_rows(
        queries.page_texts(spark, data_dir).drop("n_shared_lines").collect(),
        [
            (page_id, url, extract_article(html), len(extract_article(html)))
            for page_id, url, html in pages
        ],
    )
