"""A set similarity join that finds all remaining edges in large candidate groups without comparing all pairs.

Only shingles that occur in multiple components can connect them. With those sorted rarest first, two similar
sets must share a shingle in their prefixes, because their whole overlap has to fit from that shingle onward.
This prefix filter prunes most documents up front. The rest are grouped by prefix shingle and compared against
a growing number of pivots, until no remaining shingle could connect two components.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsky.llm.components import connected_components, with_components
from civicsky.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    join_salted,
    with_group_stats,
)
from civicsky.scratch import materialize, materialize_with_count

FIRST_PIVOTS = 4
PIVOT_GROWTH = 16


def verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct `pairs` (doc_id, other) whose Jaccard similarity meets the `percent` threshold.

    Similarity is computed on the full `shingle_sets` (doc_id, shingles). A pivot can appear in a large share
    of all pairs, so it must be in `other`, the salted join key.
    """
    pairs = materialize(pairs.filter(F.col("doc_id") != F.col("other")).distinct())
    other_sets = shingle_sets.toDF("other", "other_shingles")
    joined = join_salted(
        pairs.join(shingle_sets, "doc_id"),
        other_sets,
        "other",
        find_hot_keys(pairs, "other"),
        salt_by="doc_id",
    )
    intersection_size = F.size(F.array_intersect("shingles", "other_shingles")).cast(
        "long"
    )
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    return joined.filter(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("doc_id", "other")


def merge_similar_components(
    shingle_sets: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Merge `components` wherever two of the `shingle_sets` meet the `percent` Jaccard similarity threshold."""
    postings = materialize(_build_prefix_postings(shingle_sets, components, percent))
    n_pivots = FIRST_PIVOTS
    while True:
        postings, row_count = materialize_with_count(
            _filter_unresolved_postings(postings, components)
        )
        if not row_count:
            return components
        is_pivot = _is_pivot(n_pivots)
        edges, row_count = materialize_with_count(
            verify_candidate_pairs(
                _generate_candidate_pairs(postings.filter(is_pivot), postings),
                shingle_sets,
                percent,
            )
        )
        if row_count:
            components = connected_components(edges.union(components))
        postings = postings.filter(~is_pivot).select(
            "shingle", "doc_id", "size", "room"
        )
        n_pivots *= PIVOT_GROWTH


def _build_prefix_postings(
    shingle_sets: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Build an inverted index of prefix shingles: those that could be the first a set shares with a similar set.

    `room` is the maximum size of a similar set whose first shared shingle is this one.
    """
    shingles = with_components(shingle_sets, broadcast_if_small(components)).select(
        "doc_id",
        "component_id",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    cross_component_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("count"), _has_multiple_components())
        .filter("mixed")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    return (
        with_group_stats(shingles, cross_component_shingles, "shingle")
        .withColumn("rest", F.dense_rank().over(frequency_window).cast("long"))
        .filter(100 * F.col("rest") >= percent * F.col("size"))
        .withColumn(
            "room", F.floor(F.col("rest") * (100 + percent) / percent) - F.col("size")
        )
        .select("shingle", "doc_id", "size", "room")
    )


def _filter_unresolved_postings(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Keep the postings that could still connect two components.

    Adds per-shingle statistics, including `count` and `best`, the document with the largest `room - size`.
    """
    labeled = with_components(postings, broadcast_if_small(components))
    slack = F.col("room") - F.col("size")
    shingle_stats = labeled.groupBy("shingle").agg(
        F.count("*").alias("count"),
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
        F.max(F.struct(slack.alias("slack"), "doc_id")).alias("best"),
        _has_multiple_components(),
    )
    shingle_stats = shingle_stats.filter(F.col("mixed") & (F.col("best.slack") >= 0))
    return with_group_stats(labeled, shingle_stats, "shingle").filter(
        (F.col("room") >= F.col("least_size")) & (F.col("size") <= F.col("most_room"))
    )


def _is_pivot(n_pivots: int) -> Column:
    """Return a predicate that samples about `n_pivots` documents per shingle.

    Hashing `doc_id` selects the same documents across shingles where possible. The smaller set of a similar
    pair always satisfies `room >= size`, so only such sets need to be pivots.
    """
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    is_selected = (F.col("doc_id") == F.col("best.doc_id")) | (
        hash_fraction * F.col("count") <= n_pivots
    )
    return is_selected & (F.col("room") >= F.col("size"))


def _generate_candidate_pairs(pivots: DataFrame, postings: DataFrame) -> DataFrame:
    pivots = pivots.select(
        "shingle", F.struct("doc_id", "component_id", "size", "room").alias("pivot")
    )
    return (
        join_salted(
            postings,
            pivots,
            "shingle",
            find_hot_keys(postings, "shingle"),
            salt_by="doc_id",
        )
        .filter(F.col("component_id") != F.col("pivot.component_id"))
        .filter(
            (F.col("size") <= F.col("pivot.room"))
            & (F.col("pivot.size") <= F.col("room"))
        )
        .select("doc_id", F.col("pivot.doc_id").alias("other"))
    )


def _has_multiple_components() -> Column:
    return (F.min("component_id") != F.max("component_id")).alias("mixed")
