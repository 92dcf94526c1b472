"""Shared helpers to key documents, checkpoint results, and join them back to the input.

A row's ``KEY`` is its document ID plus a hash of its text. It is deterministic across task retries
and supports null or duplicate IDs. Rows with the same key get the same result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, xxhash64

from tillwatch.llm.arrays import iter_row_chunks
from tillwatch.sources.scratch import new_scratch_path

KEY = ("doc_id", "mark")

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``KEY`` and ``text``, nesting other columns in ``rest`` to avoid name collisions."""
    other_columns = [
        named(name) for name in docs.columns if name.lower() not in ("doc_id", "text")
    ]
    text_hash = xxhash64(text_or_empty()).alias("mark")
    return docs.select(
        "doc_id", text_hash, "text", F.struct(*other_columns).alias("rest")
    )


def to_compact_keyed_rows(docs: DataFrame) -> DataFrame:
    """Key rows like ``to_keyed_rows``, for operators that shuffle many rows per document.

    Eagerly checks for duplicate IDs. If there are none, the ID alone identifies a row, so ``mark``
    is replaced with a boolean flag that compresses well.
    """
    has_duplicate_ids = not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return (
        to_keyed_rows(docs)
        if has_duplicate_ids
        else to_keyed_rows(docs).withColumn("mark", isnull("doc_id"))
    )


def attach(rows: DataFrame, results_df: DataFrame, how: str = "left") -> DataFrame:
    """Join ``results_df`` on ``KEY``. Uses a sort-merge join, as both sides grow with the corpus."""
    results_df = results_df.withColumnsRenamed(
        {name: f"found_{name}" for name in KEY}
    ).hint("merge")
    same_id = col("doc_id").eqNullSafe(col("found_doc_id"))
    same_text = col("mark") == col("found_mark")
    return rows.join(results_df, same_id & same_text, how).drop(
        "found_doc_id", "found_mark"
    )


def restore_columns(docs: DataFrame, rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns of ``docs`` after ``to_keyed_rows`` and append ``results``.

    Result columns replace input columns of the same name.
    """
    input_columns = [
        (
            col(name)
            if name.lower() in ("doc_id", "text")
            else col("rest")[name].alias(name)
        )
        for name in docs.columns
        if name.lower() not in results
    ]
    return rows.select(
        *input_columns, *(value.alias(name) for name, value in results.items())
    )


def evaluated_once(function: Callable[..., Column]) -> Callable[..., Column]:
    """Mark an expensive UDF nondeterministic so a filter on its result does not re-evaluate it."""
    return function.asNondeterministic()


def get_struct_fields(struct: Column, *names: str) -> dict[str, Column]:
    """Return the given struct fields as a mapping from name to column."""
    return {name: struct[name] for name in names}


def keyed_schema(rows: DataFrame, columns_ddl: str) -> str:
    """Build a DDL schema from the ``KEY`` columns of ``rows`` followed by ``columns_ddl``."""
    return f"{rows.select(*KEY).schema.toNullable().toDDL()}, {columns_ddl}"


def keyed_batch(
    source: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch from the ``KEY`` of the given ``source`` rows followed by ``columns``."""
    return pa.record_batch({name: source[name].take(rows) for name in KEY} | columns)


def flat_map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    columns_ddl: str,
) -> DataFrame:
    """Apply ``function`` to small chunks of keyed rows.

    It must yield batches with the ``KEY`` columns followed by those in ``columns_ddl``.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_chunks(batch["text"]):
                yield from function(batch[row_slice])

    texts_df = rows.drop("rest").withColumn("text", text_or_empty())
    return texts_df.mapInArrow(process_partition, keyed_schema(rows, columns_ddl))


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Cap Arrow batches sent to Python at ``max_bytes``, unless a limit is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, max_bytes)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory so they survive executor loss.

    Shuffle file cleanup is enabled for the write, so an operator's peak disk usage is that of its
    largest step rather than the sum of all its steps.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
