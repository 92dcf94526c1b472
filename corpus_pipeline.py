"""From raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns.
Documents require ``doc_id``, ``text`` and ``lang``; extra columns may have any name, including ones
that operators use internally. Null and empty texts pass through every stage, long texts are never
truncated, ids may be null or duplicated, and empty input produces empty output.

``python corpus_pipeline.py DATA OUT`` runs all stages and writes the result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, size, when

from tillwatch.llm import bpe
from tillwatch.llm.decontamination import find_benchmark_passages
from tillwatch.llm.near_dedup import group_near_duplicates
from tillwatch.llm.queries import WORD_BPE, read, get_tokenizer_path
from tillwatch.llm.rows import (
    KEY,
    to_keyed_rows,
    limit_arrow_batches,
    named,
    restore_columns,
    store,
)
from tillwatch.llm.suffix_dedup import remove_repeated_bytes
from tillwatch.llm.toxicity import score_toxicity, train_toxicity_model
from tillwatch.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``labels`` and filter documents by per-language threshold."""
    model = train_toxicity_model(docs, read(spark, sf_dir, "labels"))
    scored = score_toxicity(
        to_keyed_rows(docs).withColumn("lang", col("rest.lang")), model
    )
    return restore_columns(docs, scored.filter(~col("rejected")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group and deduplicate identical rows."""
    canonical = group_near_duplicates(to_keyed_rows(docs)).filter("kept")
    return restore_columns(docs, canonical.dropDuplicates(list(KEY)))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and drop documents this empties.

    ``n_chars`` is recomputed for modified texts.
    """
    deduped = remove_repeated_bytes(to_keyed_rows(docs), whole_characters=True)
    modified = col("n_removed") > 0
    new_text = col("kept_bytes").cast("string")
    updates = {"text": when(modified, new_text).otherwise(col("text"))}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(modified, length(new_text)).otherwise(
            col("rest.n_chars")
        )
    remaining = deduped.filter(~modified | (octet_length("kept_bytes") > 0))
    return restore_columns(docs, remaining, **updates).select(*map(named, docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a ``benchmark`` item."""
    flagged = find_benchmark_passages(
        to_keyed_rows(docs), read(spark, sf_dir, "benchmark")
    )
    return restore_columns(docs, flagged.filter(~col("contaminated")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the ``decoded`` tokens.

    Overwrites existing columns with those names. Sets the session's Arrow batch limit if unset.
    """
    limit_arrow_batches(spark, bpe.TEXT_BYTES_PER_BATCH)
    path = get_tokenizer_path(WORD_BPE)
    encoded = bpe.encode(docs, path).drop("text")
    return bpe.decode(
        encoded.withColumn("n_tokens", size("token_ids").cast("long")), path
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    for stage in cleaning_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
