"""Cluster decline messages that have the same meaning but different wording, without labels.

Messages usually follow "source: reason", so words right after the prefix get the highest weight.
Each word's leader is the most frequent pattern containing it. A pattern is linked to the most
similar leader of its words, which takes one comparison per word and avoids an all-pairs join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    log1p,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    min_by,
    regexp_replace,
    sort_array,
    sqrt,
    struct,
    to_date,
    transform,
    xxhash64,
)

from tillwatch.functions.columns import array_sum, alias_columns
from tillwatch.functions.text import distinct_words, normalize_message
from tillwatch.operators.components import connected_components
from tillwatch.operators.enrich import is_decline
from tillwatch.operators.hot_groups import find_hot_keys, look_up_skewed
from tillwatch.operators.keyed import look_up
from tillwatch.sources.scratch import materialize

_PREFIX_WEIGHT = 0.3


def decline_message_clusters(
    gateway: DataFrame, min_similarity: float = 0.6
) -> DataFrame:
    """Return one row per message pattern, with its cluster's most frequent pattern as ``family``.

    A new failure type appears as a cluster with a recent ``family_first_seen``; a reworded message
    for a known failure does not.
    """
    patterns = materialize(_aggregate_by_pattern(gateway))
    edges = _link_to_leaders(materialize(_word_vectors(patterns)), min_similarity)
    members = patterns.join(
        connected_components(edges), col("rank") == col("node"), "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "rank"))
    )
    cluster_aggs = {
        "family_patterns": count("*"),
        "family_declines": F.sum("declines"),
        "family_first_seen": F.min("first_seen"),
    }
    clusters = members.groupBy("component").agg(
        *alias_columns(family=min_by("pattern", "rank"), **cluster_aggs)
    )
    return look_up_skewed(members, clusters, "component", spread_by="rank").select(
        "family", "pattern", "declines", "first_seen", "last_seen", *cluster_aggs
    )


def _aggregate_by_pattern(gateway: DataFrame) -> DataFrame:
    """Aggregate declines by ``pattern``. ``rank`` is a pattern ID that sorts most frequent first."""
    load_date = to_date("loaded_at")
    rank = struct(*alias_columns(rarity=-col("declines"), hash=xxhash64("pattern")))
    return (
        gateway.filter(is_decline() & col("message").isNotNull())
        .groupBy(normalize_message(col("message")).alias("pattern"))
        .agg(
            *alias_columns(
                declines=count("*"),
                first_seen=F.min(load_date),
                last_seen=F.max(load_date),
            )
        )
        .withColumn("rank", rank)
    )


def _word_vectors(patterns: DataFrame) -> DataFrame:
    """Build each pattern's ``vector``, a map from word to its positional weight times its IDF."""
    reason_words = distinct_words(regexp_replace("pattern", "^[^:]*:", ""))
    prefix_words = array_except(distinct_words(col("pattern")), reason_words)

    def to_weighted_word(word: Column, weight: Column) -> Column:
        return struct(*alias_columns(word=word, weight=weight))

    weighted_words = concat(
        transform(
            reason_words, lambda word, pos: to_weighted_word(word, 1 / sqrt(pos + 1))
        ),
        transform(
            prefix_words, lambda word: to_weighted_word(word, lit(_PREFIX_WEIGHT))
        ),
    )
    words = patterns.select("rank", inline(weighted_words))
    idf = words.groupBy("word").agg(
        log1p(patterns.count() / count("*")).alias("rarity")
    )
    entry = struct("word", col("weight") * col("rarity"))
    return (
        look_up_skewed(words, idf, "word", spread_by="rank")
        .groupBy("rank")
        .agg(map_from_entries(sort_array(collect_list(entry))).alias("vector"))
    )


def _link_to_leaders(vectors: DataFrame, min_similarity: float) -> DataFrame:
    """Link each pattern to its most similar higher-ranked leader that meets ``min_similarity``."""
    pattern_words = vectors.select("rank", explode(map_keys("vector")).alias("word"))
    leaders = pattern_words.groupBy("word").agg(F.min("rank").alias("leader"))
    pattern_leaders = look_up_skewed(
        pattern_words, leaders, "word", spread_by="rank"
    ).select("rank", "leader")
    candidate_pairs = materialize(
        pattern_leaders.filter(col("leader") < col("rank")).distinct()
    )
    scored_pairs = look_up(
        candidate_pairs.join(vectors, "rank"),
        vectors.toDF("leader", "leader_vector"),
        "leader",
        spread_by="rank",
        hot=find_hot_keys(candidate_pairs, "leader"),
    ).withColumn("similarity", _cosine_similarity(col("vector"), col("leader_vector")))
    nearest_leader = min_by("leader", struct(-col("similarity"), "leader")).alias(
        "leader"
    )
    return (
        scored_pairs.filter(col("similarity") >= min_similarity)
        .groupBy("rank")
        .agg(nearest_leader)
    )


def _cosine_similarity(vector_a: Column, vector_b: Column) -> Column:
    def l2_norm(vector: Column) -> Column:
        return sqrt(
            array_sum(transform(map_values(vector), lambda weight: weight * weight))
        )

    products = map_values(
        map_zip_with(vector_a, vector_b, lambda _, left, right: left * right)
    )
    return array_sum(array_compact(products)) / (l2_norm(vector_a) * l2_norm(vector_b))
