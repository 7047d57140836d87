"""Near-duplicate detection using circulant MinHash, LSH banding, and exact Jaccard verification.

Documents with identical shingle sets are collapsed to one representative. Members of a small bucket are
compared pairwise, while members of a large bucket are compared against a single pivot. Large buckets that
still span multiple components, such as unrelated texts sharing a passage, are resolved exactly by
`crowds.merge_similar_components`. No bucket is dropped or capped, and large buckets are never expanded
into all pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsky.llm.components import connected_components, with_components
from civicsky.llm.crowds import merge_similar_components, verify_candidate_pairs
from civicsky.llm.minhash import CirculantMinHash
from civicsky.llm.tasks import apply_text_udf
from civicsky.operators.skew import (
    materialize_lookup,
    broadcast_if_small,
    with_group_stats,
)
from civicsky.scratch import ScratchScope, materialize, materialize_with_count

# Maximum bucket size for pairwise comparison. Larger buckets use a pivot.
SMALL_BUCKET = 8


def group_near_duplicates(
    docs: DataFrame, percent: int = 80, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `percent`, ignoring ASCII case.

    Returns one row per input row with doc_id, n_shingles, component_id (the smallest doc_id in the connected
    component) and kept (whether doc_id equals component_id). Texts without words never match. Neither do rows
    with a null doc_id, which get a null component and are kept. Rows with the same doc_id share a component.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    sketch = apply_text_udf(
        docs.sparkSession,
        minhash.sketches,
        "size long, digest binary, buckets array<long>",
    )
    with ScratchScope() as scope:
        sketches = materialize(
            docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
        )
        components = broadcast_if_small(
            _find_components(docs, sketches, percent, minhash)
        )
        grouped = with_components(
            sketches.select("doc_id", F.col("size").alias("n_shingles")), components
        )
        return scope.keep(
            grouped.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Return the rows kept by `group_near_duplicates`, deduplicated on doc_id and text."""
    duplicate_ids = (
        group_near_duplicates(docs, percent, minhash)
        .groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    duplicate_ids = materialize_lookup(duplicate_ids)
    join_condition = docs["doc_id"] == duplicate_ids["doc_id"]
    deduplicated = docs.join(
        duplicate_ids.filter("kept"), join_condition, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return docs.join(duplicate_ids, join_condition, "left_anti").union(deduplicated)


def _find_components(
    docs: DataFrame, sketches: DataFrame, percent: int, minhash: CirculantMinHash
) -> DataFrame:
    valid_sketches = sketches.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
    with_digest_stats = with_group_stats(
        valid_sketches, _find_duplicate_keys(valid_sketches, "digest"), "digest", "left"
    )
    representatives = with_digest_stats.filter(
        F.col("other").isNull() | (F.col("other") == F.col("doc_id"))
    )
    postings = representatives.select(
        "doc_id", "size", F.explode("buckets").alias("bucket")
    )
    members = materialize(
        with_group_stats(postings, _find_duplicate_keys(postings, "bucket"), "bucket")
    )

    shingle_set = apply_text_udf(
        docs.sparkSession, minhash.full_sets, "shingles array<long>"
    )
    candidates = docs.select("doc_id", "text").join(
        materialize_lookup(members.select("doc_id").distinct()), "doc_id", "semi"
    )
    shingle_sets = materialize(
        candidates.select("doc_id", shingle_set["shingles"].alias("shingles"))
    )

    large_bucket_members = members.filter(F.col("count") > SMALL_BUCKET)
    pivot_pairs = large_bucket_members.groupBy("doc_id").agg(
        F.min("other").alias("other")
    )
    edges = verify_candidate_pairs(
        _small_bucket_pairs(members, percent).union(pivot_pairs), shingle_sets, percent
    )
    components = connected_components(
        materialize(edges.union(with_digest_stats.select("doc_id", "other").dropna()))
    )

    unresolved_ids, n_unresolved = materialize_with_count(
        _find_docs_in_mixed_buckets(large_bucket_members, components)
    )
    if not n_unresolved:
        return components
    return merge_similar_components(
        shingle_sets.join(
            broadcast_if_small(unresolved_ids, n_unresolved), "doc_id", "semi"
        ),
        components,
        percent,
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated values of `key`, with their `count` and the smallest doc_id as `other`."""
    key_stats = df.groupBy(key).agg(
        F.count("*").alias("count"), F.min("doc_id").alias("other")
    )
    return key_stats.filter(F.col("count") > 1)


def _small_bucket_pairs(members: DataFrame, percent: int) -> DataFrame:
    small_bucket_members = members.filter(F.col("count") <= SMALL_BUCKET).select(
        "bucket", "doc_id", "size"
    )
    size_filter = 100 * F.least("size", "other_size") >= percent * F.greatest(
        "size", "other_size"
    )
    pairs = small_bucket_members.join(
        small_bucket_members.toDF("bucket", "other", "other_size"), "bucket"
    )
    return pairs.filter((F.col("other") < F.col("doc_id")) & size_filter).select(
        "doc_id", "other"
    )


def _find_docs_in_mixed_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the doc_ids in buckets that span more than one connected component."""
    mixed_buckets = (
        with_components(members, broadcast_if_small(components))
        .groupBy("bucket")
        .agg((F.min("component_id") != F.max("component_id")).alias("mixed"))
        .filter("mixed")
    )
    return (
        with_group_stats(members, mixed_buckets, "bucket").select("doc_id").distinct()
    )
