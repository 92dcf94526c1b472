"""Find benchmark passages in documents by a prefix-filtered set join, with built-in functions only.

A benchmark window is a set of (shingle, offset) pairs. A passage that matches ``needed`` of a
window's ``n`` shingles must match at least one of any ``n - needed + 1`` of them. This prefix is
built from the shingles that are rarest in the corpus, and only the prefix is joined to the
documents (Chaudhuri et al., 2006; Xiao et al., 2008). Each match gives a candidate position for the
window. Length and position filters prune candidates where it does not fit, and the rest are
verified by comparing words.

The benchmark side is broadcast in blocks sized by estimated bytes, so the corpus is never shuffled
by shingle and frequent shingles do not become hot keys. Each additional block costs one corpus
scan, whose result is materialized before the next block is broadcast.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from tillwatch.llm.rows import (
    KEY,
    attach,
    to_keyed_rows,
    restore_columns,
    store,
    text_or_empty,
)
from tillwatch.operators.hot_groups import look_up_skewed

# All non-alphanumeric ASCII characters. Java regex uses a lookup table for explicitly listed
# characters, which is many times faster than testing several ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_ROW_BYTES = 64
_WORD_BYTES = 16


def _words() -> Column:
    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def _hash_shingle(words_col: str, start: Column, size: int) -> Column:
    return xxhash64(
        lit(size), *(get(words_col, start + offset) for offset in range(size))
    )


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows as ``item_id``, ``window_id`` and ``window_words``."""
    items = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    starts = sequence(lit(1), greatest(F.size("words") - window + 1, lit(1)))
    words = F.slice("words", col("start"), window)
    window_id = unhex(md5(array_join(words, " ")))
    return (
        items.withColumn("start", explode(starts))
        .select("item_id", window_id.alias("window_id"), words.alias("window_words"))
        .distinct()
    )


def _window_shingles(windows: DataFrame, shingle_sizes: list[int]) -> DataFrame:
    """Explode each window into one row per ``shingle``, with its starting ``offset``."""
    offsets = sequence(lit(0), F.size("window_words") - col("size"))
    hashes_by_size = (
        when(col("size") == size, _hash_shingle("window_words", col("offset"), size))
        for size in shingle_sizes
    )
    return windows.withColumn("offset", explode(offsets)).withColumn(
        "shingle", coalesce(*hashes_by_size)
    )


def _document_shingles(keyed_docs: DataFrame, shingle_sizes: list[int]) -> DataFrame:
    """Explode each document's ``words`` into one ``shingle`` per ``position`` and shingle size."""
    positions = keyed_docs.select(*KEY, _words().alias("words")).select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    shingles = array(
        *(_hash_shingle("words", col("position"), size) for size in shingle_sizes)
    )
    return positions.withColumn("shingle", explode(shingles))


def _split_broadcast_blocks(
    df: DataFrame, row_bytes: Column, block_bytes: int
) -> Iterator[DataFrame]:
    """Split a materialized DataFrame by hash into broadcast blocks of about ``block_bytes``."""
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    num_blocks = total_bytes // block_bytes + 1
    block_id = pmod(xxhash64(*df.columns), num_blocks)
    return (broadcast(df.filter(block_id == i)) for i in range(num_blocks))


def _union_sequentially(results: Iterable[DataFrame]) -> DataFrame:
    """Materialize each block's result in turn and union them, so no plan holds two blocks."""
    return reduce(DataFrame.union, map(store, results))


def _select_prefix_shingles(
    shingles: DataFrame, corpus: DataFrame, block_bytes: int
) -> DataFrame:
    """Select just enough of each window's rarest shingles that any match must include one."""
    blocks = _split_broadcast_blocks(
        store(shingles.select("shingle").distinct()), lit(_ROW_BYTES), block_bytes
    )
    block_matches = (
        corpus.select("shingle").join(block, "shingle") for block in blocks
    )
    counts = _union_sequentially(
        matches.groupBy("shingle").count() for matches in block_matches
    )
    with_counts = shingles.join(counts.hint("merge"), "shingle", "left").fillna(
        {"count": 0}
    )

    by_frequency = sort_array(collect_list(struct("count", "offset", "shingle")))
    window_cols = ["window_id", "window_words", "size", "needed"]
    sorted_shingles = with_counts.groupBy(*window_cols).agg(
        by_frequency.alias("ordered")
    )
    prefix = F.slice("ordered", 1, F.size("ordered") - col("needed") + 1)
    return (
        sorted_shingles.select(*window_cols, inline(prefix))
        .filter(col("count") > 0)
        .drop("count")
    )


def _find_occurrences(corpus: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return window matches in the documents as ``KEY``, ``window_id``, ``start`` and ``end``."""
    start = col("position") - col("offset")
    window_length = F.size("window_words")
    is_long_enough = F.size("words") >= window_length
    in_bounds = (start >= 0) & (start + window_length <= F.size("words"))
    # The explode keeps verification out of the code-generated loop over all words.
    passage = explode(array(F.slice("words", start + 1, window_length)))
    candidates = corpus.join(prefixes, "shingle").filter(is_long_enough & in_bounds)

    def is_shingle_match(position: Column) -> Column:
        size = col("size")
        return F.slice("passage", position, size) == F.slice(
            "window_words", position, size
        )

    matching_positions = F.filter(
        sequence(lit(1), window_length - col("size") + 1), is_shingle_match
    )
    return (
        candidates.withColumn("passage", passage)
        .filter(F.size(matching_positions) >= col("needed"))
        .select(
            *KEY,
            "window_id",
            start.alias("start"),
            (start + window_length).alias("end"),
        )
    )


def _aggregate_hits(occurrences: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect the sorted ``hit_words`` and ``item_ids`` for each ``KEY`` with an occurrence."""
    word_index = explode(sequence("start", col("end") - 1)).alias("word")
    words = occurrences.select(*KEY, word_index)
    items = look_up_skewed(occurrences, item_windows, "window_id", "doc_id").select(
        *KEY, "item_id"
    )
    return (
        words.unionByName(items, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(
            sort_array(collect_set("word")).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_size: int = 3,
    containment: float = 1.0,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Flag the words in ``docs`` that match a passage of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window`` consecutive words of an item, or all the words of a shorter item. A passage of the
    same length matches if at least the fraction ``containment`` of the window's shingles
    (``shingle_size`` words each) appear at the same offsets. A value of 1 requires an exact match.

    Adds these columns to ``docs`` (``doc_id``, ``text``), replacing any with the same name:
    ``n_words``, ``hit_words`` (0-based word indices), ``item_ids`` (distinct, sorted) and
    ``contaminated``. A null text has no words. An item with a null id still flags words but is not
    listed. Document ids may be null or duplicated, and duplicate rows are preserved. An empty
    benchmark matches nothing, and very long texts are processed in full.
    """
    if not (0 < containment <= 1 and 1 <= shingle_size <= window):
        raise ValueError(
            "containment must be above 0 and at most 1, and a shingle fit a window"
        )
    item_windows = store(_item_windows(benchmark, window))
    window_length = F.size("window_words")
    effective_size = least(window_length, lit(shingle_size))
    min_matches = ceil(
        (window_length - effective_size + 1) * lit(containment).cast("decimal(10, 9)")
    ).cast("int")
    windows = (
        item_windows.drop("item_id")
        .distinct()
        .withColumns({"size": effective_size, "needed": min_matches})
    )
    shingle_sizes = [
        row[0] for row in item_windows.select(effective_size).distinct().collect()
    ] or [shingle_size]

    keyed_docs = to_keyed_rows(docs)
    corpus = _document_shingles(keyed_docs, shingle_sizes)
    prefixes = store(
        _select_prefix_shingles(
            _window_shingles(windows, shingle_sizes), corpus, block_bytes
        )
    )
    text_bytes = octet_length(array_join("window_words", ""))
    blocks = _split_broadcast_blocks(
        prefixes, 2 * _ROW_BYTES + _WORD_BYTES * window_length + text_bytes, block_bytes
    )
    hits = _aggregate_hits(
        _union_sequentially(_find_occurrences(corpus, block) for block in blocks),
        item_windows,
    )

    with_word_counts = keyed_docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(_WORD)).cast("long")
    )
    return restore_columns(
        docs,
        attach(with_word_counts, hits),
        n_words=col("n_words"),
        hit_words=coalesce("hit_words", array()),
        item_ids=coalesce("item_ids", array()),
        contaminated=col("hit_words").isNotNull(),
    )
