"""Test the language and toxicity classifiers on unseen texts."""

import random
import re
import tracemalloc
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm import corpus
from tillwatch.llm import queries, sampling, text_cnn
from tillwatch.llm.language_id import identify_languages, train_language_model
from tillwatch.llm.text_cnn import Network, Tokens
from tillwatch.llm.toxicity import score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up placeholders for real insults.
INSULTS = ["grumbleworp", "snarfle", "blorg", "zzyx"]


def labelled_texts(seed: int, count: int) -> list[tuple]:
    """Generate documents cycling through the languages, with insults in ids divisible by 5."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        lang = corpus.LANGUAGES[doc_id % 4]
        words = corpus.words(rng, rng.randint(5, 80), lang)
        for _ in range(2 * (doc_id % 5 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS).title() + "!")
        rows.append((doc_id, " ".join(words), lang))
    return rows


@pytest.fixture(scope="module")
def training_docs(spark):
    return corpus.create_documents_df(
        spark, labelled_texts(1, 400) + corpus.edge_case_rows(random.Random(2))
    )


@pytest.fixture(scope="module")
def language_model(training_docs):
    return train_language_model(corpus.with_conflicting_columns(training_docs))


@pytest.fixture(scope="module")
def toxicity_model(spark, training_docs):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (9000, 0), (9003, 0), (12345, 1)]
    docs = corpus.with_conflicting_columns(training_docs)
    return train_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_identifies_languages_of_unseen_texts(spark, language_model):
    rows = labelled_texts(3, 200)
    docs = corpus.create_documents_df(spark, rows).withColumns(
        {"lang": lit("xx"), "score": lit("old")}
    )
    result = identify_languages(
        corpus.with_conflicting_columns(docs), language_model
    ).collect()
    corpus.assert_conflicting_columns_preserved(result)
    assert {row.doc_id: row.lang_pred for row in result} == {
        row[0]: row[2] for row in rows
    }
    assert all(0.9 < row.score <= 1 and row.accepted for row in result)


def test_language_id_handles_edge_case_texts(spark, rng, language_model):
    mostly_german = (
        corpus.random_text(rng, 5_000) + " " + corpus.random_text(rng, 60_000, "de")
    )
    texts = [None, "", "12 ?! €😀", "中文", mostly_german]
    docs = corpus.create_documents_df(spark, [(None, text) for text in texts])
    result = identify_languages(docs, language_model).select(
        "lang_pred", "score", "accepted"
    )
    *no_letter_rows, unseen_lang_row, long_row = result.collect()
    assert no_letter_rows == [("und", 0.0, False)] * 3
    assert (
        unseen_lang_row.lang_pred in corpus.LANGUAGES and not unseen_lang_row.accepted
    )
    assert long_row.lang_pred == "de"
    assert (
        identify_languages(
            corpus.create_documents_df(spark, []), language_model
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([(1, "word", "en")], "en"),
        ([(1, "word", "en"), (2, "слово", "ru")], "en"),
    ],
)
def test_language_id_handles_empty_or_tiny_training_sets(spark, rows, expected):
    model = train_language_model(corpus.create_documents_df(spark, rows))
    result = identify_languages(corpus.create_documents_df(spark, [(1, "word")]), model)
    assert result.first().lang_pred == expected


def test_scores_toxicity_of_unseen_texts(spark, toxicity_model):
    docs = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, labelled_texts(3, 200))
    )
    result = score_toxicity(docs, toxicity_model).collect()
    corpus.assert_conflicting_columns_preserved(result)
    assert all(
        row.rejected == (row.score >= 0.7) == (row.doc_id % 5 == 0) for row in result
    )
    assert sorted(toxicity_model.thresholds) == sorted(corpus.LANGUAGES)


def test_language_affects_toxicity_threshold_but_not_score(spark, rng, toxicity_model):
    trailing_insults_text = f"{corpus.random_text(rng, 3_000)} {' '.join(INSULTS)}"
    rows = [(None, trailing_insults_text, lang) for lang in ("en", "xx", None)] + [
        (1, None),
        (1, ""),
    ]
    lenient_model = toxicity_model._replace(thresholds={"en": 1.1})
    result = score_toxicity(
        corpus.create_documents_df(spark, rows), lenient_model
    ).collect()
    assert [row.rejected for row in result] == [False, True, True, False, False]
    assert len({round(row.score, 6) for row in result}) == 2
    assert (
        score_toxicity(corpus.create_documents_df(spark, []), toxicity_model).collect()
        == []
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (5, 1)], [(n, 0) for n in range(20)]])
def test_rejects_nothing_when_training_data_lacks_a_class(spark, training_docs, labels):
    model = train_toxicity_model(
        training_docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scored = score_toxicity(training_docs, model)
    assert scored.filter("rejected OR NOT score BETWEEN 0 AND 1").isEmpty()


def test_multiword_filters_learn_toxic_phrase_of_benign_words(rng):
    labels = np.arange(600) % 2
    phrases = ("off buzz", "buzz off")
    texts = [
        f"{corpus.random_text(rng, 8)} {phrases[label]} {corpus.random_text(rng, 8)}"
        for label in labels
    ]
    tokens = Tokens.of(pa.array(texts))
    untrained = text_cnn.train(tokens, labels, np.arange(400), steps=0)
    network = text_cnn.train(tokens, labels, np.arange(400))
    assert ((untrained.logits(tokens) > 0) == labels)[400:].mean() < 0.6
    assert ((network.logits(tokens) > 0) == labels)[400:].mean() > 0.95


def random_network_weights(tokens: Tokens) -> list[np.ndarray]:
    """Return the arrays of a randomized network with a separate embedding per token bucket."""
    labels = np.arange(len(tokens.bounds) - 1) % 2
    np_rng = np.random.default_rng(0)
    network = text_cnn.train(tokens, labels, np.arange(len(labels)), steps=3)
    network.embeddings.own_rows(np.unique(tokens.buckets)[1:])
    allocated_buckets, *weights = network.plain_arrays()
    return [
        allocated_buckets,
        *(np_rng.normal(0, 0.3, w.shape) * (w != 0) for w in weights),
    ]


def test_gradients_match_finite_differences():
    tokens = Tokens.of(pa.array([text for _, text, _ in labelled_texts(4, 60)]))
    labels = (np.arange(60) % 5 == 0).astype(int)
    np_rng = np.random.default_rng(0)
    allocated_buckets, *weights = random_network_weights(tokens)

    def compute_loss(params: list[np.ndarray]) -> float:
        logits = Network.of(allocated_buckets, *params).logits(tokens)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    network = Network.of(allocated_buckets, *weights)
    dense_grad = np.zeros(weights[0].shape)
    buckets, sparse_grad, *other_grads = network.gradients(tokens, labels)
    dense_grad[network.embeddings.rows[buckets]] = sparse_grad
    for layer, grad in enumerate([dense_grad, *other_grads]):
        step = 1e-7 * np_rng.normal(size=grad.shape) * (weights[layer] != 0)
        perturbed = [w + step if i == layer else w for i, w in enumerate(weights)]
        assert compute_loss(perturbed) - compute_loss(weights) == pytest.approx(
            (grad * step).sum(), rel=1e-3
        )


def test_toxicity_logits_match_reference_implementation(monkeypatch):
    monkeypatch.setattr(text_cnn, "_WORDS_PER_STRETCH", 37)
    tokens = Tokens.of(pa.array(["", *(text for _, text, _ in labelled_texts(5, 9))]))
    embeddings, filters, output = network = Network.of(*random_network_weights(tokens))
    expected = []
    for start, end in pairwise(tokens.bounds):
        pairs = [*tokens.buckets[start:end], (0, 0), (0, 0)]
        vectors = [
            sum(embeddings.vectors[embeddings.rows[bucket]] for bucket in pair)
            for pair in pairs
        ]
        windows = [np.concatenate(vectors[i : i + 3]) for i in range(end - start)]
        pooled = [max(window @ kernel for window in windows) for kernel in filters.T]
        expected.append(output @ [*pooled, np.log1p((end - start) / 300), 1])
    assert network.logits(tokens) == pytest.approx(expected)


def test_gradients_and_minhashes_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array(["", *(text for _, text, _ in labelled_texts(5, 9))])
    tokens = Tokens.of_many([texts[:4], texts[4:4], texts[4:]])
    labels = np.arange(10) % 2
    assert all(map(np.array_equal, tokens, Tokens.of(texts)))
    network = Network.of(*random_network_weights(tokens))
    gradients = network.gradients(tokens, labels)
    hashes = tokens.min_hashes(4)
    monkeypatch.setattr(text_cnn, "_WORDS_PER_STRETCH", 7)
    assert all(map(np.allclose, network.gradients(tokens, labels), gradients))
    assert np.array_equal(tokens.min_hashes(4), hashes)


def test_training_on_very_long_text_uses_bounded_memory(rng):
    network = Network.of(
        *random_network_weights(Tokens.of(pa.array(["some words", "some more"])))
    )
    tokens = Tokens.of(pa.array([f"{corpus.random_text(rng, 1_000)} " * 1_000]))
    tracemalloc.start()
    try:
        network.gradients(tokens, np.ones(1))
        tokens.min_hashes(4)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(tokens.buckets) > 10**6 and peak < 16 << 20


def test_language_scores_match_reference_implementation(spark, language_model):
    def predict_reference(text: str) -> tuple[str, float]:
        words = [
            b" %b " % word
            for word in re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
        ]
        ngrams = [
            w[i : i + n]
            for w in words
            for n in range(2, 6)
            for i in range(len(w) - n + 1)
        ]
        buckets = [
            int.from_bytes(ngram, "little") * 0x9E3779B97F4A7C15 % 2**64 >> 46
            for ngram in ngrams
        ]
        model = language_model
        logits = model.embeddings[buckets].mean(axis=0) @ model.output
        odds = np.exp(
            logits * model.sharpness * len(ngrams) ** model.growth + model.log_prior
        )
        return model.languages[odds.argmax()], pytest.approx(
            odds.max() / odds.sum(), abs=1e-4
        )

    texts = ["Er", "on, 12 eau!", "ge  in\nно", "zzz"]
    docs = corpus.create_documents_df(spark, [*enumerate(texts)])
    result = identify_languages(docs, language_model).select("lang_pred", "score")
    assert result.collect() == [*map(predict_reference, texts)]
    uniform_model = language_model._replace(sharpness=0.0, log_prior=np.zeros(4))
    assert identify_languages(docs, uniform_model).first().lang_pred == min(
        corpus.LANGUAGES
    )


def test_supports_thousands_of_languages(spark):
    rows = [
        (doc_id, text, f"lang{doc_id}") for doc_id, text, _ in labelled_texts(6, 2_001)
    ]
    docs = corpus.create_documents_df(spark, rows)
    assert len(train_language_model(docs).languages) == 2_001
    labels = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(2_001)], LABELS_SCHEMA
    )
    scored = score_toxicity(docs, train_toxicity_model(docs, labels, max_rows=400))
    assert scored.filter("rejected = (doc_id % 5 = 0)").count() > 1_980


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [(queries.languages, 2, 4), (queries.toxicity_scores, 1, 3)],
)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, query, fold, folds):
    def is_held_out(doc_id: int) -> bool:
        return crc32(str(doc_id).encode()) % folds == fold

    def run_query(corrupt_labels: bool) -> list[tuple]:
        data_dir = f"{tmp_path}/{corrupt_labels}"
        rows = []
        labels = []
        for doc_id, text, lang in labelled_texts(7, 120):
            is_corrupted = corrupt_labels and is_held_out(doc_id)
            rows.append((doc_id, text, "xx" if is_corrupted else lang))
            labels.append((doc_id, int((doc_id % 5 == 0) != is_corrupted)))
        corpus.create_documents_df(spark, rows).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
            f"{data_dir}/labels.parquet"
        )
        return sorted(row[:4] for row in query(spark, data_dir).collect())

    baseline = run_query(False)
    assert [row[1] for row in baseline] == [
        *map(is_held_out, range(120))
    ] and run_query(True) == baseline


def test_stratified_sample_respects_limits_and_preserves_small_strata(spark):
    rows = [(n, "x" * 100, "common" if n >= 3 else None) for n in range(2_000)]
    docs = corpus.create_documents_df(
        spark, rows + rows[:1] * 500 + [(-1, "x" * 10_000, None)]
    )

    def sample(max_rows: int, max_bytes: int) -> pa.Table:
        eligible = sampling.build_sampling_frame(docs, "lang")
        return sampling.sample_stratified_texts(
            docs, eligible, ["lang"], max_rows, max_bytes
        )

    row_limited = sample(50, 10**6)
    byte_limited = sample(50, 3_000)
    assert len(row_limited) == 50 and row_limited["lang"].null_count == 4
    assert sum(row_limited["weight"].to_pylist()) == pytest.approx(2_001)
    assert (
        sum(map(len, byte_limited["text"].to_pylist())) <= 3_000
        and byte_limited["lang"].null_count == 3
    )
