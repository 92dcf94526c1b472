"""Shared streaming utilities: triggers, checkpoints and exactly-once running totals."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.sources.stored_table import StoredTable

_FOLDERS_PER_MERGE = 16


@dataclass(frozen=True)
class TriggerConfig:
    """Stream trigger settings. The default processes all available input in one batch and stops.

    Set ``every`` to an interval such as ``"1 minute"`` to keep running and poll for new files.
    """

    files_per_batch: int | None = None
    every: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def run_stream(writer: DataStreamWriter, job_dir: str, pace: TriggerConfig) -> None:
    """Run a streaming query until it terminates, resuming from the checkpoint in ``job_dir``."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{job_dir}/checkpoint").trigger(
        **trigger
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def batch_label(batch_id: int) -> str:
    """Return the ``StoredTable`` commit label for a micro-batch."""
    return f"batch-{batch_id}"


def last_batch_id(table: StoredTable) -> int:
    """Return the ID of the latest batch committed to ``table``, or -1 if there is none."""
    return int((table.last_label() or batch_label(-1)).removeprefix("batch-"))


def append_batch(rows: DataFrame, batch_id: int, path: str, sort_by: str) -> DataFrame:
    """Idempotently append a micro-batch to the table at ``path`` and return the full table.

    Each segment directory covers a range of batches. Every ``_FOLDERS_PER_MERGE`` segments of equal
    span are compacted into one, sorted by ``sort_by``. The number of segments read and the write
    amplification therefore grow logarithmically with the number of batches.
    """
    spark = rows.sparkSession
    end_id = batch_id + 1
    span = 1
    while end_id % span == 0:
        segment = _folder(spark, path, end_id - span, span)
        if not segment.exists():
            if child_span := span // _FOLDERS_PER_MERGE:
                first_ids = range(end_id - span, end_id, child_span)
                rows = _union_folders(
                    _folder(spark, path, first_id, child_span) for first_id in first_ids
                ).sort(sort_by)
            segment.replace(rows, batch_label(batch_id))
        span *= _FOLDERS_PER_MERGE
    return read_batches(spark, path, batch_id)


def read_batches(spark: SparkSession, path: str, last_id: int) -> DataFrame:
    """Read the rows written by ``append_batch`` through ``last_id``, using the fewest segments."""
    segments, end_id, span = [], last_id + 1, 1
    while end_id:
        if end_id % (span * _FOLDERS_PER_MERGE) == 0:
            span *= _FOLDERS_PER_MERGE
        else:
            end_id -= span
            segments.append(_folder(spark, path, end_id, span))
    return _union_folders(segments)


def _folder(spark: SparkSession, path: str, first_id: int, batches: int) -> StoredTable:
    return StoredTable(spark, f"{path}/batches-{first_id}-to-{first_id + batches - 1}")


def _union_folders(segments: Iterable[StoredTable]) -> DataFrame:
    return reduce(DataFrame.union, (segment.read() for segment in segments))


def update_running_totals(
    totals_table: StoredTable,
    batch_id: int,
    added: DataFrame,
    removed: DataFrame | None = None,
) -> None:
    """Apply additions and retractions to a small totals table, dropping keys whose sums are all 0.

    The batch ID is committed atomically with the totals, so a replayed batch is counted only once.
    """
    label = batch_label(batch_id)
    if totals_table.last_label() == label:
        return
    measures = [field for field in added.schema if field.name not in totals_table.keys]
    combined_df = added
    if removed is not None:
        combined_df = combined_df.unionByName(
            removed.withColumns({m.name: -col(m.name) for m in measures})
        )
    if totals_table.exists():
        combined_df = combined_df.unionByName(totals_table.read())
    totals_df = combined_df.groupBy(*totals_table.keys).agg(
        *(F.sum(m.name).cast(m.dataType).alias(m.name) for m in measures)
    )
    totals_table.replace(
        totals_df.filter(greatest(*(col(m.name) != 0 for m in measures))), label
    )
