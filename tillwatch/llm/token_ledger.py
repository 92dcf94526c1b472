"""Incrementally maintain token totals by source, language and tokenizer version using signed deltas.

Only the texts in the current batch are tokenized. Previous counts for those documents are looked up
and retracted, so a delete or update needs neither the old text nor a full recount of the corpus.
"""

import base64
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    struct,
)

from tillwatch.llm.rows import store, text_or_empty
from tillwatch.sources.stored_table import StoredTable

# Standard pre-tokenization regex for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_MEASURES = ["n_documents", "n_bytes", "n_tokens"]


class TokenCounter(NamedTuple):
    """A tokenizer ``version`` and a function that builds its token count expression."""

    version: str
    count: Callable[[Column], Column]


WHITESPACE_WORD_COUNTER = TokenCounter(
    "words", lambda text: regexp_count(text, lit(r"[^ \t-\r]+"))
)


def byte_pair_counter(ranks_path: str, pattern: str = SPLIT_PATTERN) -> TokenCounter:
    """Build a token counter from a byte-level BPE ranks file.

    The version combines the file stem with a hash of the file content and ``pattern``.
    """
    path = Path(ranks_path)
    content = path.read_bytes()

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for texts in batches:
            yield pa.array(
                [len(encoding.encode_ordinary(t.as_py())) for t in texts], pa.int64()
            )

    digest = sha256(content + pattern.encode()).hexdigest()
    return TokenCounter(
        f"{path.stem}@{digest[:8]}", lambda text: count_tokens(make_valid_utf8(text))
    )


class TokenLedger:
    """Token totals and the underlying per-document counts, stored under ``path``.

    Batch IDs are consecutive and start at 0, as in Structured Streaming's ``foreachBatch``. Commits
    are idempotent: replaying a committed batch is a no-op, and retrying an interrupted batch
    completes it. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, counters: Sequence[TokenCounter]
    ):
        self._counters = counters
        self._counts = StoredTable(spark, f"{path}/counts", ["doc_id", *_GROUP_COLUMNS])
        self._totals = StoredTable(spark, f"{path}/totals", _GROUP_COLUMNS)

    def commit(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Delete the ``doc_id`` values in ``deletes``, then apply ``upserts``.

        ``upserts`` needs ``doc_id``, ``text``, ``source`` and ``lang``; other columns are ignored.
        An upsert replaces all previous counts for its ID, across all tokenizers. Rows in a batch
        that share an ID, including a null ID, are all counted and later replaced together. Null
        text has zero tokens, and a null source or language forms its own group. Empty batches and
        deletes of unknown IDs leave the counts unchanged. Long texts are not truncated.
        """
        next_batch_id = _count_committed_batches(self._counts)
        if batch_id < next_batch_id:
            return
        if batch_id > next_batch_id:
            raise ValueError(
                f"batch {next_batch_id} must be committed before batch {batch_id}"
            )

        new_counts = store(self._count(upserts))
        affected_ids = new_counts.select("doc_id")
        if deletes is not None:
            affected_ids = affected_ids.union(deletes.select("doc_id"))
        old_counts = self._counts.rows_matching(affected_ids, like=new_counts)

        # Write the totals first: until the counts are replaced, a retry reads the same old rows.
        if _count_committed_batches(self._totals) == batch_id:
            retractions = old_counts.withColumns(
                {name: -col(name) for name in _MEASURES}
            )
            delta = store(_sum_by(new_counts.unionByName(retractions), _GROUP_COLUMNS))
            old_totals = self._totals.rows_matching(
                delta.select(*_GROUP_COLUMNS), like=delta
            )
            new_totals = _sum_by(old_totals.unionByName(delta), _GROUP_COLUMNS).filter(
                "n_documents != 0"
            )
            self._totals.swap(old_totals, new_totals, str(batch_id))
        self._counts.swap(old_counts, new_counts, str(batch_id))

    def totals(self) -> DataFrame:
        """Return ``n_documents``, ``n_bytes`` and ``n_tokens`` for each group.

        Groups are keyed by ``source``, ``lang`` and ``tokenizer``; those with no documents are
        omitted. Requires at least one prior commit.
        """
        return self._totals.read()

    def _count(self, docs: DataFrame) -> DataFrame:
        count_structs = (
            struct(
                lit(counter.version).alias("tokenizer"),
                counter.count(text_or_empty()).cast("long").alias("n_tokens"),
            )
            for counter in self._counters
        )
        size_cols = lit(1).alias("n_documents"), octet_length(text_or_empty()).alias(
            "n_bytes"
        )
        doc_counts = docs.select(
            "doc_id", "source", "lang", *size_cols, inline(array(*count_structs))
        )
        return _sum_by(doc_counts, ["doc_id", *_GROUP_COLUMNS])


def _count_committed_batches(table: StoredTable) -> int:
    label = table.last_label()
    return 0 if label is None else int(label) + 1


def _sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _MEASURES))
