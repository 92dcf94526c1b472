"""Group near-duplicate documents with HyperMinHash LSH, without materializing all candidate pairs.

1. Documents with identical shingle sets are deduplicated into one node, so exact duplicates add no
   further work.
2. Nodes with an identical band of registers share an LSH bucket. Overlapping buckets are grouped
   under a hub node, so a text is shuffled once per hub rather than once per band.
3. Each task processes a tile, a size-bounded subset of a hub. For nodes that share a band and are
   not yet connected, it estimates similarity from the sketches and verifies the likely matches
   against the full shingle sets.
4. A hub too large for one tile is split into overlapping tiles, which connects a large cluster of
   near duplicates in linear work. Only the residual nodes, those left outside the hub's main
   component, are then compared with all others, tile by tile, so no edge is lost.
5. If the residual nodes span many tiles, as pages built from one template do, an exact prefix
   filter runs first. A node that cannot reach the threshold on common shingles alone is removed
   from the tiles and compared only with nodes that share enough of its rare shingles.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm import arrays, hyperminhash
from tillwatch.llm.arrays import Texts
from tillwatch.llm.hyperminhash import BUCKETS, REGISTER_TYPE, ShingleSets
from tillwatch.llm.rows import (
    KEY,
    attach,
    flat_map_texts,
    to_keyed_rows,
    keyed_batch,
    restore_columns,
    store,
)
from tillwatch.operators.components import connected_components
from tillwatch.operators.hot_groups import look_up_skewed

# Per-node overhead added to the shingle count; limits the number of short texts in a tile.
_NODE_WEIGHT = 256
# Up to this many tiles of residual nodes, comparing all pairs is cheaper than the prefix filter.
_MAX_UNFILTERED_PARTS = 3
# Maximum document frequency of a rare shingle.
_RARE_SHINGLE_MAX_DOCS = 16


class _Matcher(NamedTuple):
    """Executor-side logic for sketching texts, computing LSH bands and matching nodes in a tile."""

    shingle: int
    threshold: float
    miss_rate: float
    band_width: int

    def sketch(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingle_sets = ShingleSets.of(batch["text"], self.shingle)
        digests = map(
            xxhash.xxh3_128_digest,
            np.split(shingle_sets.hashes, shingle_sets.bounds[1:-1]),
        )
        yield keyed_batch(
            batch,
            np.arange(len(batch)),
            n_shingles=shingle_sets.sizes(),
            digest=pa.array(digests, pa.binary()),
            registers=pa.array(
                map(np.ndarray.tobytes, shingle_sets.registers()), pa.binary()
            ),
        )

    def band(self, sketches: pa.Array) -> pa.Array:
        keys = hyperminhash.band_keys(_to_register_matrix(sketches), self.band_width)
        return arrays.list_column(
            keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
        )

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_row_chunks(batch["text"]):
                shingle_sets = ShingleSets.of(batch["text"][chunk], self.shingle)
                exploded = (
                    batch[chunk]
                    .drop_columns("text")
                    .take(arrays.expand_row_indices(shingle_sets.sizes())[0])
                )
                yield exploded.append_column(
                    "shingle", pa.array(shingle_sets.hashes.view(np.int64))
                )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return edges connecting the similar nodes in a tile, at most one per node.

        Nodes with the same ``component`` are already connected. If the tile has ``guest`` nodes,
        only host-guest pairs are compared.
        """
        tile = tile.sort_by([("guest", "ascending"), ("node", "ascending")])
        tile = tile.combine_chunks().to_batches()[0]
        initial_labels = tile["component"].to_numpy()
        num_hosts = tile["guest"].false_count
        bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
        registers = _to_register_matrix(tile["registers"])
        zero_probs = hyperminhash.leading_zero_probabilities(
            tile["n_shingles"].to_numpy()
        )
        verifier = None

        labels = initial_labels.copy()
        for node_idx in range(num_hosts):
            start = node_idx + 1 if num_hosts == len(tile) else num_hosts
            candidates = start + np.flatnonzero(labels[start:] != labels[node_idx])
            candidates = candidates[(bands[candidates] == bands[node_idx]).any(axis=1)]
            estimate, num_filled = hyperminhash.estimate_jaccard(
                registers[node_idx],
                zero_probs[node_idx],
                registers[candidates],
                zero_probs[candidates],
            )
            # By Hoeffding's bound, a larger underestimate has probability at most miss_rate.
            margin = np.sqrt(-np.log(self.miss_rate) / (2 * num_filled))
            candidates = candidates[estimate + margin >= self.threshold]
            if len(candidates):
                verifier = verifier or _Verifier(
                    ShingleSets.of(tile["text"], self.shingle)
                )
                matches = candidates[
                    verifier.jaccard(node_idx, candidates) >= self.threshold
                ]
                labels_to_merge = np.append(labels[matches], labels[node_idx])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        edges = np.unique(
            np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
        )
        return pa.table({"node": edges[0], "peer": edges[1]})


class _Verifier:
    """Computes exact Jaccard similarity between the nodes of one tile."""

    def __init__(self, shingle_sets: ShingleSets):
        unique_hashes, self._shingles = np.unique(
            shingle_sets.hashes, return_inverse=True
        )
        self._starts = shingle_sets.bounds[:-1]
        self._ends = shingle_sets.bounds[1:]
        self._sizes = shingle_sets.sizes()
        self._held = np.zeros(len(unique_hashes), np.int32)

    def jaccard(self, node_idx: int, candidates: np.ndarray) -> np.ndarray:
        node_shingles = self._shingles[self._starts[node_idx] : self._ends[node_idx]]
        candidate_shingles = self._shingles[
            arrays.concat_ranges(self._starts[candidates], self._ends[candidates])
        ]
        sizes = self._sizes[candidates]
        self._held[node_shingles] = 1
        overlap = arrays.reduce_rows(
            np.add, self._held[candidate_shingles], arrays.sizes_to_offsets(sizes)
        )
        self._held[node_shingles] = 0
        return overlap / (len(node_shingles) + sizes - overlap)


def _to_register_matrix(sketches: pa.Array) -> np.ndarray:
    return Texts.of(sketches).octets().view(REGISTER_TYPE).reshape(-1, BUCKETS)


def _join_on_node(rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows``, which has a few rows per ``node``, to a lookup table with one row per node."""
    return rows.join(lookup.hint("merge"), "node", how)


def _salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str = "node"
) -> DataFrame:
    """Left join a lookup table with one row per ``key``, salting the skewed keys in ``rows``."""
    return look_up_skewed(rows, lookup.hint("merge"), key, spread_by)


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``weight``, ``bucket`` and ``hub`` for each member of a multi-node bucket.

    A bucket's hub is the lowest node ID that shares any bucket with any of its members.
    """
    members = nodes.select("node", "weight", explode("bands").alias("bucket"))
    leaders = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    members = _salted_left_join(members, leaders.filter("n > 1").drop("n"), "bucket")
    members = store(members.filter(isnotnull("leader")))
    with_min_leader = members.withColumn(
        "lowest", F.min("leader").over(Window.partitionBy("node"))
    )
    hubs = with_min_leader.groupBy("bucket").agg(F.min("lowest").alias("hub"))
    return store(_salted_left_join(members.drop("leader"), hubs, "bucket"))


def _assign_overlapping_tiles(hub_nodes: DataFrame, hubs: DataFrame) -> DataFrame:
    """Hash each node into up to two of its hub's ``parts``, so shared nodes connect the tiles."""
    part_ids = (pmod(xxhash64("node", lit(salt)), col("parts")) for salt in range(2))
    host_part = explode(array_distinct(array(*part_ids))).alias("host_part")
    assignments = _salted_left_join(hub_nodes, hubs, "hub").select(
        "hub", "node", host_part
    )
    return assignments.withColumns(
        {"guest_part": col("host_part"), "guest": lit(False), "component": col("node")}
    )


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return, per hub, the members of buckets that span more than one ``component``."""
    members = _join_on_node(members, components, "left")
    members = store(members.withColumn("component", coalesce("component", "node")))
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved = _salted_left_join(members, bucket_flags, "bucket").filter("mixed")
    return store(unresolved.select("hub", "node", "weight", "component").distinct())


def _count_hub_parts(nodes: DataFrame, tile_shingles: int) -> DataFrame:
    """Return each hub's heaviest component (``main``) and its main and residual tile counts."""
    weights = nodes.groupBy("hub", "component").agg(F.sum("weight").alias("weight"))
    main_component = F.max(struct("weight", "component"))
    return weights.groupBy("hub").agg(
        main_component["component"].alias("main"),
        ceil(main_component["weight"] / tile_shingles).alias("main_parts"),
        ceil((F.sum("weight") - main_component["weight"]) / tile_shingles).alias(
            "stray_parts"
        ),
    )


def _apply_prefix_filter(
    texts: DataFrame, matcher: _Matcher
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes that need rare shingles to match, and one tile per candidate pair.

    A match must share at least a ``threshold`` fraction of a node's shingles. Common shingles are
    assumed to be shared, so the remaining overlap must come from rare ones. The filter has no false
    negatives, and each shingle generates a bounded number of pairs.
    """
    schema = "node long, component long, shingle long"
    postings = texts.select("node", "component", "text").mapInArrow(
        matcher.list_shingles, schema
    )
    rank = row_number().over(Window.partitionBy("shingle").orderBy("node"))
    capped_postings = postings.withColumn("rank", rank).filter(
        col("rank") <= _RARE_SHINGLE_MAX_DOCS + 1
    )
    posting_list = collect_list(struct("node", "component")).alias("holders")
    rare_index = (
        capped_postings.groupBy("shingle")
        .agg(posting_list)
        .filter(size("holders") <= _RARE_SHINGLE_MAX_DOCS)
    )
    rare_postings = store(rare_index.drop("shingle")).select(
        inline("holders"), "holders"
    )

    rare_counts = _join_on_node(
        texts.drop("text"), rare_postings.groupBy("node").count()
    )
    min_overlap = (
        floor(matcher.threshold * col("n_shingles")) - col("n_shingles") + col("count")
    )
    filtered_nodes = store(
        rare_counts.select("node", min_overlap.alias("needed")).filter("needed > 0")
    )

    cooccurrences = rare_postings.select(
        "node", "component", explode("holders").alias("other")
    )
    cross_component = cooccurrences.filter(col("component") != col("other.component"))
    overlap_counts = cross_component.groupBy("node", "component", "other").count()
    pair = sort_array(array(struct("node", "component"), "other")).alias("pair")
    candidate_pairs = (
        _join_on_node(overlap_counts, filtered_nodes)
        .filter("count >= needed")
        .select(pair)
        .distinct()
    )
    min_node, max_node = (col("pair.node")[side] for side in range(2))
    tile_key = [
        min_node.alias("hub"),
        max_node.alias("host_part"),
        lit(-1).alias("guest_part"),
    ]
    return filtered_nodes, candidate_pairs.select(
        *tile_key, lit(False).alias("guest"), inline("pair")
    )


def _remaining_seats(
    nodes: DataFrame, texts: DataFrame, matcher: _Matcher, tile_shingles: int
) -> DataFrame:
    """Assign unresolved nodes to tiles that cover every pair that may be missing an edge."""
    oversized_hubs = store(
        _count_hub_parts(nodes, tile_shingles).filter(
            f"stray_parts > {_MAX_UNFILTERED_PARTS}"
        )
    )
    if oversized_hubs.isEmpty():
        return _assign_residual_tiles(nodes, tile_shingles)
    flagged_nodes = store(
        _salted_left_join(
            nodes, oversized_hubs.select("hub", lit(True).alias("crowded")), "hub"
        )
    )
    nodes_to_filter = (
        flagged_nodes.filter("crowded").select("node", "component").distinct()
    )
    filtered_nodes, pair_tiles = _apply_prefix_filter(
        _join_on_node(texts, nodes_to_filter), matcher
    )
    flagged_nodes = _join_on_node(flagged_nodes, filtered_nodes, "left")
    remaining_nodes = store(
        flagged_nodes.filter(isnull("crowded") | isnull("needed")).select(
            *nodes.columns
        )
    )
    return _assign_residual_tiles(remaining_nodes, tile_shingles).unionByName(
        pair_tiles
    )


def _assign_residual_tiles(nodes: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign tiles that compare each node outside a hub's main component with the whole hub.

    These residual nodes are hashed into the hub's first parts and the main component into the rest.
    Each residual part is paired, as the host side, with itself and with every later part.
    """
    hubs = _count_hub_parts(nodes, tile_shingles)
    is_residual = col("component") != col("main")
    node_hash = xxhash64("node")
    num_residual = col("stray_parts")
    num_main = col("main_parts")
    part = when(is_residual, pmod(node_hash, num_residual)).otherwise(
        num_residual + pmod(node_hash, num_main)
    )
    paired_parts = sequence(
        lit(0), when(is_residual, num_residual + num_main).otherwise(num_residual) - 1
    )
    return (
        _salted_left_join(nodes, hubs, "hub")
        .withColumn("met", explode(paired_parts))
        .select(
            "hub",
            "node",
            least(part, "met").alias("host_part"),
            greatest(part, "met").alias("guest_part"),
            (part > col("met")).alias("guest"),
            "component",
        )
    )


def _find_components(
    rows: DataFrame, nodes: DataFrame, matcher: _Matcher, tile_shingles: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a verified edge."""
    members = _get_bucket_members(nodes)
    hub_nodes = store(members.drop("bucket").distinct())
    num_parts = ceil(F.sum("weight") / tile_shingles).alias("parts")
    hubs = store(hub_nodes.groupBy("hub").agg(num_parts))

    candidate_nodes = _join_on_node(nodes, hub_nodes, "left_semi").select(
        "first.doc_id", "first.mark", "node", "n_shingles", "registers", "bands"
    )
    texts = store(
        attach(rows.drop("rest"), candidate_nodes, "inner")
        .drop(*KEY)
        .dropDuplicates(["node"])
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return matcher.link(tile)

    def find_edges(tile_assignments: DataFrame) -> DataFrame:
        tiles = _join_on_node(tile_assignments, texts).groupBy(
            "hub", "host_part", "guest_part"
        )
        return store(tiles.applyInArrow(link_tile, "node long, peer long"))

    components = connected_components(
        find_edges(_assign_overlapping_tiles(hub_nodes, hubs))
    )
    split_hubs = hubs.filter("parts > 1")
    if split_hubs.isEmpty():
        return components
    members = _salted_left_join(members, split_hubs, "hub").filter("parts > 1")
    assignments = _remaining_seats(
        _find_unresolved_nodes(members, components), texts, matcher, tile_shingles
    )
    merged = connected_components(find_edges(assignments))
    with_merged_ids = _salted_left_join(
        components, merged.toDF("component", "merged"), "component"
    )
    relabelled = with_merged_ids.select(
        "node", coalesce("merged", "component").alias("component")
    )
    return relabelled.union(merged).distinct()


def group_near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle`` consecutive words, split on ASCII whitespace with A-Z lowercased; a
    shorter text forms a single shingle. Every edge is verified against the full sets. LSH banding
    and the sketch estimate each miss a pair exactly at the threshold with probability about
    ``miss_rate``, and more similar pairs far less often. A task holds about twice ``tile_shingles``
    shingles, or one longer text.

    Adds these columns to ``docs`` (``doc_id``, ``text``), replacing any with the same name:
    ``n_shingles``, ``component_id`` (the lowest ID in the component; null only if all IDs are null)
    and ``kept`` (true for the document with that ID). If several texts in a component share that
    ID, one is kept. Duplicate rows are preserved and get the same result. Null or blank texts match
    nothing. Empty input returns an empty DataFrame.
    """
    matcher = _Matcher(
        shingle, threshold, miss_rate, hyperminhash.band_width(threshold, miss_rate)
    )

    @arrow_udf("array<long>")
    def compute_band_keys(sketches: pa.Array) -> pa.Array:
        return arrays.apply_in_chunks(matcher.band, sketches)

    rows = to_keyed_rows(docs)
    sketch_schema = "n_shingles long, digest binary, registers binary"
    sketches = store(
        flat_map_texts(rows, matcher.sketch, sketch_schema).filter("n_shingles > 0")
    )
    unique_sketches = sketches.groupBy("digest", "n_shingles").agg(
        F.min(struct(isnull("doc_id").alias("unnamed"), *KEY)).alias("first"),
        any_value("registers").alias("registers"),
    )
    # Materialize the nodes so their generated IDs stay stable in all later steps.
    nodes = store(
        unique_sketches.withColumn("bands", compute_band_keys("registers")).withColumns(
            {
                "node": monotonically_increasing_id(),
                "weight": col("n_shingles") + _NODE_WEIGHT,
            }
        )
    )

    clustered = _join_on_node(
        nodes, _find_components(rows, nodes, matcher, tile_shingles), "left"
    )
    clustered = store(
        clustered.select(
            "digest", "first", coalesce("component", "node").alias("group")
        )
    )
    canonical_docs = clustered.groupBy("group").agg(F.min("first").alias("keeper"))
    canonical_by_digest = _salted_left_join(
        clustered, canonical_docs, "group", "digest"
    ).select("digest", "keeper")
    dedup_results = _salted_left_join(
        sketches.drop("registers"), canonical_by_digest, "digest", "doc_id"
    ).distinct()

    is_unclustered = col("keeper").isNull()
    canonical = col("keeper")
    is_canonical = col("doc_id").eqNullSafe(canonical["doc_id"]) & (
        col("mark") == canonical["mark"]
    )
    return restore_columns(
        docs,
        attach(rows, dedup_results),
        n_shingles=coalesce("n_shingles", lit(0)),
        component_id=when(is_unclustered, col("doc_id")).otherwise(canonical["doc_id"]),
        kept=is_unclustered | is_canonical,
    )
