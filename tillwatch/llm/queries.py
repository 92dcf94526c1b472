"""Queries that run the corpus operators on whole tables and report counts and digests.

Each query takes a SparkSession and the directory containing ``documents``, ``labels``,
``benchmark`` and ``pages`` as ``<table>.parquet``, and returns one row per input row.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from tillwatch.llm import bpe
from tillwatch.llm.decontamination import find_benchmark_passages
from tillwatch.llm.language_id import identify_languages, train_language_model
from tillwatch.llm.line_dedup import drop_repeated_lines
from tillwatch.llm.near_dedup import group_near_duplicates
from tillwatch.llm.page_differencing import extract_main_text
from tillwatch.llm.rows import limit_arrow_batches, text_or_empty
from tillwatch.llm.substring_dedup import remove_repeated_words
from tillwatch.llm.suffix_dedup import remove_repeated_bytes
from tillwatch.llm.toxicity import score_toxicity, train_toxicity_model

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` by CRC32. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _digest(values: Column, separator: str) -> Column:
    return sha2(array_join(values, separator), 256)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(read(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word sequences that occur more than once."""
    normalized_text = trim(regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_words(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after line deduplication.

    A line shared by at least three documents is kept only in the newest (highest ID).
    """
    return drop_repeated_lines(
        read(spark, data_dir, "documents"), highest_id_keeps=True
    ).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the word-level BPE vocabulary, then decode it.

    Sets an Arrow batch size limit on the session if none is configured.
    """
    limit_arrow_batches(spark, bpe.TEXT_BYTES_PER_BATCH)
    path = get_tokenizer_path(WORD_BPE, tokenizer_dir)
    return bpe.decode(
        bpe.encode(read(spark, data_dir, "documents"), path), path
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated words and matched benchmark items by 10-gram overlap."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(read(spark, data_dir, "documents"), shingle=2).select(
        "doc_id",
        "n_shingles",
        "component_id",
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` third of labels from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = train_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.7).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "rejected",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_shared_lines",
    )
