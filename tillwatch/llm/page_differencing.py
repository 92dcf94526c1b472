"""Extract the main text of web pages by removing boilerplate shared with neighbouring pages.

Pages on the same host with similar paths share a template. Pages are therefore sorted by host and
path, each page's lines are aligned with those of its nearest neighbours by longest common
subsequence, and the aligned lines are removed. Only line hashes are sorted and aligned, and large
hosts are partitioned across as many tasks as needed.

Diffing alone makes two kinds of error, which explicit markup corrects where available. Comments and
rotating ads differ between pages but are not article text. Conversely, a paragraph quoted by
neighbouring articles is shared but is not boilerplate, unless nearly every page on the host has it.
"""

from os.path import commonprefix

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tillwatch.llm import arrays
from tillwatch.llm.alignment import longest_common_subsequence
from tillwatch.llm.html_lines import (
    FURNITURE,
    PROSE,
    UNMARKED,
    Line,
    extract_text_lines,
)
from tillwatch.llm.rows import evaluated_once, named, store, text_or_empty
from tillwatch.operators.hot_groups import find_hot_keys, look_up_skewed
from tillwatch.operators.keyed import look_up

_URL_PATTERN = (
    r"(?s)^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
_PAGE_KEY = ["host", "path", "content"]
_PAGES_PER_TILE = 128
# Number of candidate neighbours on each side of a page, and how many of them the diff uses.
_REACH, _PARTNERS = 3, 2
# Minimum count and fraction of a host's distinct pages that must contain a host-wide line.
_HOST_WIDE_PAGES, _HOST_WIDE_SHARE = 5, 0.95


def _parse_url() -> list[Column]:
    """Return columns for the lowercased host and the path, including its query string."""
    url = text_or_empty("url")
    return [
        lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    ]


def _page_dedup_key() -> Column:
    """Return a page's deduplication key, or null if it has no host so such rows can be spread."""
    return when(col("host") != "", concat_ws("#", "host", "content")).alias("identity")


def _extract_marked_lines(page: pa.Scalar, use_markup: bool) -> list[Line]:
    lines = extract_text_lines(page.as_py())
    return lines if use_markup else [Line(line.text, UNMARKED) for line in lines]


def _extract_body(lines: list[Line]) -> bytes:
    """Join the lines not marked as boilerplate. Same-host pages with equal bodies are duplicates."""
    return "\n".join(text for text, mark in lines if mark != FURNITURE).encode()


def _build_outline(html: Column, use_markup: bool) -> Column:
    """Return a struct of the page's body hash (``content``) and each line's hash, size and mark."""

    @arrow_udf(
        "content string, hashes array<long>, sizes array<int>, marks array<byte>"
    )
    def compute_outlines(pages: pa.Array) -> pa.Array:
        content_hashes = []
        line_hashes = []
        sizes = []
        marks = []
        offsets = [0]
        for page in pages:
            lines = _extract_marked_lines(page, use_markup)
            content_hashes.append(xxhash.xxh3_128_hexdigest(_extract_body(lines)))
            line_hashes += [
                xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines
            ]
            sizes += [len(line.text) for line in lines]
            marks += [line.mark for line in lines]
            offsets.append(len(sizes))
        return arrays.struct_column(
            content=pa.array(content_hashes, pa.string()),
            hashes=arrays.list_column(pa.array(line_hashes, pa.int64()), offsets),
            sizes=arrays.list_column(pa.array(sizes, pa.int32()), offsets),
            marks=arrays.list_column(pa.array(marks, pa.int8()), offsets),
        )

    return compute_outlines(html)


def _find_host_wide_lines(pages: DataFrame) -> DataFrame:
    """Collect each host's ``host_wide`` line hashes, which total about one page's worth at most."""
    lines = pages.select("host", explode(array_distinct("hashes")).alias("hash"))
    frequent_lines = store(
        lines.groupBy("host", "hash").count().filter(f"count >= {_HOST_WIDE_PAGES}")
    )
    page_counts = pages.groupBy("host").agg(count("*").alias("pages")).hint("merge")
    is_host_wide = col("count") >= _HOST_WIDE_SHARE * col("pages")
    host_wide_lines = look_up_skewed(
        frequent_lines, page_counts, "host", "hash"
    ).filter(is_host_wide)
    return host_wide_lines.groupBy("host").agg(collect_list("hash").alias("host_wide"))


def _rank_pages_by_url(outlines: DataFrame) -> DataFrame:
    """Rank materialized pages consecutively by URL, without forcing a host into one partition."""
    sorted_pages = outlines.repartitionByRange(*_PAGE_KEY).sortWithinPartitions(
        *_PAGE_KEY
    )
    id_cols = {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    numbered = store(sorted_pages.withColumns(id_cols))

    # Safe to collect: there is only one row per shuffle partition.
    partition_stats = sorted(
        numbered.groupBy("part").agg(F.min("serial"), count("*")).collect()
    )
    offsets = arrays.sizes_to_offsets(
        [num_pages for _, _, num_pages in partition_stats]
    ).tolist()
    shifts = [
        (part_id, offset - min_id)
        for (part_id, min_id, _), offset in zip(partition_stats, offsets)
    ]
    shifts = broadcast(
        outlines.sparkSession.createDataFrame(shifts, "part int, shift long")
    )
    rank = (col("serial") + col("shift")).alias("rank")
    return numbered.join(shifts, "part").select(*outlines.columns, rank)


def _has_own_article(page: dict, shared_hashes: set[int]) -> bool:
    """Check that a page's unshared text is at least as long as any shared, non-host-wide line.

    An article passes regardless of template size. A date or counter next to duplicated paragraphs
    does not.
    """
    lines = list(zip(page["hashes"], page["sizes"]))
    host_wide = set(page["host_wide"] or ())
    max_shared_size = max(
        (size for h, size in lines if h in shared_hashes and h not in host_wide),
        default=1,
    )
    return sum(size for h, size in lines if h not in shared_hashes) >= max_shared_size


def _find_aligned_lines(page: dict, neighbours: list[dict]) -> set[int]:
    """Return the indices of lines that align with each of the nearest eligible neighbours.

    Near duplicates and pages with no lines in common are ineligible. If only near duplicates align,
    return the host-wide lines that align with the nearest one.
    """

    def distance(neighbour: dict) -> tuple[int, int, int]:
        prefix = commonprefix([page["path"], neighbour["path"]])
        return -len(prefix), abs(neighbour["rank"] - page["rank"]), neighbour["rank"]

    distinct_alignments, duplicate_alignments = [], []
    for neighbour in sorted(neighbours, key=distance):
        if aligned := set(
            longest_common_subsequence(page["hashes"], neighbour["hashes"])
        ):
            shared_hashes = {page["hashes"][i] for i in aligned}
            is_distinct = _has_own_article(page, shared_hashes) or _has_own_article(
                neighbour, shared_hashes
            )
            (distinct_alignments if is_distinct else duplicate_alignments).append(
                aligned
            )
            if len(distinct_alignments) == _PARTNERS:
                break
    if distinct_alignments:
        return set.intersection(*distinct_alignments)
    host_wide = set(page["host_wide"] or ())
    return {
        i
        for aligned in duplicate_alignments[:1]
        for i in aligned
        if page["hashes"][i] in host_wide
    }


def _find_lines_to_delete(page: dict, aligned: set[int]) -> list[int]:
    """Return the body line indices to delete. Lines marked as prose qualify only if host-wide.

    All prose is kept if any such line is longer than the page's unaligned text, because a host may
    contain only versions of a single article.
    """
    marks = page["marks"]
    sizes = page["sizes"]
    host_wide = set(page["host_wide"] or ())
    body_indices = [i for i, mark in enumerate(marks) if mark != FURNITURE]
    host_wide_prose = {
        i for i in aligned if marks[i] == PROSE and page["hashes"][i] in host_wide
    }
    unaligned_size = sum(sizes[i] for i in body_indices if i not in aligned)
    if any(sizes[i] > unaligned_size for i in host_wide_prose):
        host_wide_prose = set()
    boilerplate = host_wide_prose | {i for i in aligned if marks[i] == UNMARKED}
    return [position for position, i in enumerate(body_indices) if i in boilerplate]


def _diff_tile(tile: pa.Table) -> pa.Table:
    """Compute the ``deleted`` lines of a tile's ``own`` pages; the rest serve only as neighbours."""
    tile = tile.sort_by("rank")
    pages = tile.to_pylist()
    shared_counts = []
    deleted = []
    for i, page in enumerate(pages):
        if page["own"]:
            neighbours = pages[max(i - _REACH, 0) : i] + pages[i + 1 : i + 1 + _REACH]
            aligned = _find_aligned_lines(
                page, [n for n in neighbours if n["host"] == page["host"]]
            )
            shared_counts.append(len(aligned))
            deleted.append(_find_lines_to_delete(page, aligned))
    result = tile.filter(tile["own"]).select(["host", "content"])
    result = result.append_column("n_shared", pa.array(shared_counts, pa.int32()))
    return result.append_column("deleted", pa.array(deleted, pa.list_(pa.int32())))


def _diff_pages(outlines: DataFrame) -> DataFrame:
    """Find the lines to delete per host and body, using the first duplicate in URL order."""
    first_page = F.min(struct("path", "hashes", "sizes", "marks")).alias("first")
    deduplicated = outlines.groupBy("host", "content").agg(first_page)
    ranked = _rank_pages_by_url(
        store(deduplicated.select("host", "content", "first.*"))
    )
    ranked = look_up_skewed(
        ranked, _find_host_wide_lines(ranked).hint("merge"), "host", "rank"
    )
    first_tile, primary_tile, last_tile = (
        floor((col("rank") + offset) / _PAGES_PER_TILE)
        for offset in (-_REACH, 0, _REACH)
    )
    tiled = ranked.withColumn("tile", explode(sequence(first_tile, last_tile)))
    tiles = tiled.withColumn("own", col("tile") == primary_tile).groupBy("tile")
    schema = "host string, content string, n_shared int, deleted array<int>"
    return tiles.applyInArrow(_diff_tile, schema)


def _compress_body(html: Column, use_markup: bool) -> Column:
    """Return a page's ``content`` hash and its ``body``, compressed for the only text shuffle."""

    @evaluated_once
    @arrow_udf("content string, body binary")
    def compress_pages(pages: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        content_hashes = []
        bodies = []
        for page in pages:
            body = _extract_body(_extract_marked_lines(page, use_markup))
            content_hashes.append(xxhash.xxh3_128_hexdigest(body))
            bodies.append(compressor.compress(body))
        return arrays.struct_column(
            content=pa.array(content_hashes, pa.string()),
            body=pa.array(bodies, pa.binary()),
        )

    return compress_pages(html)


def _remove_deleted_lines(body: Column, deleted: Column) -> Column:
    @arrow_udf("string")
    def delete_lines(bodies: pa.Array, deleted_lines: pa.Array) -> pa.Array:
        decompressor = zstandard.ZstdDecompressor()

        def decompress_and_filter(
            compressed: pa.Scalar, line_indices: pa.Scalar
        ) -> str:
            lines = decompressor.decompress(compressed.as_py()).decode().split("\n")
            deleted_indices = set(line_indices.as_py() or ())
            return "\n".join(
                line for i, line in enumerate(lines) if i not in deleted_indices
            )

        return pa.array(map(decompress_and_filter, bodies, deleted_lines), pa.string())

    return delete_lines(body, deleted)


def extract_main_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Extract each page's article, one line per block. ``use_markup=False`` uses diffing alone.

    Adds these columns to ``pages`` (``url``, ``html``), replacing any with the same name: ``text``
    and ``n_shared_lines`` (the number of lines shared with neighbouring pages). Null or empty pages
    produce empty text, and long pages are not truncated. A page that has no URL, or whose host has
    no other distinct page, has no neighbours and is cleaned using markup only.

    Pages with the same URL are ordered by content hash, and ties between equally close neighbours
    go to the earlier one. Duplicate rows, and duplicate pages at any URL on a host, are preserved
    but count as one page; heavily duplicated pages are spread across tasks to avoid skew. Empty
    input returns an empty DataFrame.
    """
    passthrough_cols = [
        named(name)
        for name in pages.columns
        if name.lower() not in ("text", "n_shared_lines")
    ]
    html = make_valid_utf8(text_or_empty("html")).alias("html")
    rows = pages.select(*_parse_url(), html, struct(*passthrough_cols).alias("page"))

    rows_with_host = rows.filter(col("host") != "").withColumn(
        "lines", _build_outline(rows.html, use_markup)
    )
    outlines = store(rows_with_host.select("host", "path", "lines.*"))
    diffs = store(_diff_pages(outlines)).select(
        _page_dedup_key(), "n_shared", "deleted"
    )
    hot_keys = find_hot_keys(outlines.select(_page_dedup_key()), "identity")

    compressed = rows.withColumn("packed", _compress_body(rows.html, use_markup))
    # Salt by input partition: it may be all that distinguishes duplicates, and is stable on retry.
    partition_id = spark_partition_id().alias("origin")
    compressed = compressed.select("host", "page", "packed.*").select(
        _page_dedup_key(), "page", "body", partition_id
    )
    return look_up(
        compressed, diffs.hint("merge"), "identity", "origin", hot_keys
    ).select(
        "page.*",
        _remove_deleted_lines(col("body"), col("deleted")).alias("text"),
        coalesce("n_shared", lit(0)).alias("n_shared_lines"),
    )
