"""Test BPE against the tokenizers library, and the token ledger against recomputed totals."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.conftest import settings
from tests.faults import stop_after_write
from tests.llm import corpus
from tests.test_skew import NO_AQE_CONF, largest_task_share
from tillwatch.llm import bpe
from tillwatch.llm.queries import BYTE_BPE_RANKS, get_tokenizer_path
from tillwatch.llm.token_ledger import (
    WHITESPACE_WORD_COUNTER,
    TokenLedger,
    byte_pair_counter,
)
from tillwatch.operators.keyed import look_up

EDGE_CASE_STRINGS = [
    *" \t\n\x0b\x0c\r\x1c\x85\xa0\N{EM SPACE}\N{ZERO WIDTH SPACE}\0",
    *"aZ9.'İΣßǅ😀中\N{COMBINING ACUTE ACCENT}\N{COMBINING CARON}",
    *"\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}",
    *[
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "</w>",
        "x" * 300,
    ],
]


@pytest.mark.parametrize("frequent_words", [0, 300, 1_000_000])
def test_encode_and_decode_match_tokenizers_library(
    spark, rng, word_bpe, frequent_words
):
    texts = [
        "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(25))) for _ in range(300)
    ]
    rows = [*enumerate(texts), *corpus.edge_case_rows(rng)]
    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    actual = bpe.decode(bpe.encode(docs, word_bpe, frequent_words), word_bpe).collect()
    corpus.assert_conflicting_columns_preserved(actual)

    tokenizer = Tokenizer.from_file(word_bpe)
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    decoded = tokenizer.decode_batch(ids, skip_special_tokens=False)
    assert_same_rows(
        [(row.doc_id, row.token_ids, row.decoded) for row in actual],
        [(doc_id, *expected) for (doc_id, _), *expected in zip(rows, ids, decoded)],
    )


def test_empty_input_returns_no_rows_and_preserves_session_config(spark, word_bpe):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(conf_key)
    assert (
        bpe.decode(
            bpe.encode(corpus.create_documents_df(spark, []), word_bpe), word_bpe
        ).collect()
        == []
    )
    assert spark.conf.get(conf_key, None) is None


@pytest.mark.parametrize(("frequent_words", "salted_joins"), [(0, 1), (10, 0)])
def test_long_word_in_every_document_is_broadcast_or_salted(
    spark, word_bpe, monkeypatch, frequent_words, salted_joins
):
    task_shares = []

    def join_and_measure_skew(*args):
        joined = look_up(*args)
        task_shares.append(largest_task_share(joined))
        return joined

    monkeypatch.setattr(bpe, "look_up", join_and_measure_skew)
    # The URL is fictitious.
    texts = [
        f"w{n} https://shop.example/terms-and-conditions/of-use" for n in range(3_000)
    ]
    with settings(spark, NO_AQE_CONF):
        encoded = bpe.encode(
            corpus.create_documents_df(spark, [*enumerate(texts)]),
            word_bpe,
            frequent_words,
        )
        actual = [row.token_ids for row in sorted(encoded.collect())]
    expected = Tokenizer.from_file(word_bpe).encode_batch(
        texts, add_special_tokens=False
    )
    assert actual == [encoding.ids for encoding in expected]
    assert len(task_shares) == salted_joins and max(task_shares, default=0) < 0.22


def test_decode_skips_null_and_unknown_ids(spark, word_bpe):
    rows = [(None,), ([],), ([None, 320, -1, 10**6, 49407],), ([320],)]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>").coalesce(1), word_bpe
    )
    assert [row.decoded for row in decoded.collect()] == [
        "",
        "",
        "a</w> <|endoftext|>",
        "a</w>",
    ]


def test_rejects_tokenizer_that_preserves_whitespace(spark):
    with pytest.raises(ValueError, match="must drop white space"):
        bpe.encode(
            corpus.create_documents_df(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
        )


def test_totals_reflect_inserts_updates_and_deletes(spark, out):
    ledger = TokenLedger(spark, out, [WHITESPACE_WORD_COUNTER])

    def commit(batch_id: int, upserts: list[tuple], deletes: tuple = ()) -> list[tuple]:
        deletes_df = corpus.create_documents_df(
            spark, [(doc_id, None) for doc_id in deletes]
        )
        ledger.commit(batch_id, corpus.create_documents_df(spark, upserts), deletes_df)
        return (
            ledger.totals()
            .select("lang", "source", "n_documents", "n_tokens")
            .collect()
        )

    first_batch = [
        (1, "a b", "en", "web"),
        (2, "c", "en", "web"),
        (3, "d e f", "de", None),
    ]
    first_batch += [(None, "g", "fr", "web")] * 2
    totals_after_first = [("en", "web", 2, 3), ("de", None, 1, 3), ("fr", "web", 2, 2)]
    assert_same_rows(commit(0, first_batch), totals_after_first)

    second_batch = [
        (1, "a b c d", "en", "web"),
        (2, None, "de", None),
        (4, "h", "en", "web"),
    ]
    totals_after_second = [("en", "web", 2, 5), ("de", None, 2, 3)]
    with stop_after_write("totals", "1"):
        commit(1, second_batch, (None, 4, 99))
    with pytest.raises(ValueError, match="batch 1 must be committed"):
        commit(2, [])
    for _ in range(2):
        assert_same_rows(commit(1, second_batch, (None, 4, 99)), totals_after_second)
    assert_same_rows(commit(0, first_batch), totals_after_second)
    assert commit(2, [], (1, 2, 3, 3, 4)) == []


def test_each_tokenizer_version_has_its_own_totals(spark, rng, out):
    rows = [*corpus.edge_case_rows(rng), (1, "".join(EDGE_CASE_STRINGS))]
    counter = byte_pair_counter(get_tokenizer_path(BYTE_BPE_RANKS))
    ledger = TokenLedger(spark, out, [WHITESPACE_WORD_COUNTER, counter])
    ledger.commit(0, corpus.create_documents_df(spark, []))
    assert ledger.totals().isEmpty()
    ledger.commit(
        1, corpus.create_documents_df(spark, rows).withColumn("n_tokens", lit(-1))
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [text or "" for _, text in rows]
    sizes = (len(texts), sum(len(text.encode()) for text in texts))
    assert_same_rows(
        ledger.totals().drop("source", "lang").collect(),
        [
            ("words", *sizes, sum(len(text.encode().split()) for text in texts)),
            (
                counter.version,
                *sizes,
                sum(len(tokenizer.encode(text).ids) for text in texts),
            ),
        ],
    )
