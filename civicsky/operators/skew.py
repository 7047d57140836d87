"""Size- and skew-aware join and partitioning strategies. They affect the query plan, never the result."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsky.scratch import materialize_with_count
from civicsky.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 500_000

# A key with fewer rows than this fits easily in one task, regardless of its share of the table.
MIN_HOT_ROWS = 50_000
MAX_HOT_KEYS = 20_000
MAX_SALTS = 4_096


def broadcast_if_small(lookup: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small enough.

    The table is counted unless `row_count` is given. Larger tables use a shuffle join, where adaptive
    query execution splits skewed partitions.
    """
    row_count = lookup.count() if row_count is None else row_count
    return F.broadcast(lookup) if row_count <= MAX_BROADCAST_ROWS else lookup


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize and count `df` in one pass, then apply `broadcast_if_small`."""
    return broadcast_if_small(*materialize_with_count(df))


def spread(scanned_df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores by a unique `key` if its partitions would leave most cores idle.

    The shuffle only pays off when processing is expensive relative to input size, as with compressed JSON.
    """
    parallelism = scanned_df.sparkSession.sparkContext.defaultParallelism
    return (
        scanned_df.repartition(parallelism, key)
        if scanned_df.rdd.getNumPartitions() * 4 <= parallelism
        else scanned_df
    )


def repartition_filtered(filtered_df: DataFrame, key: str) -> DataFrame:
    """Repartition like `spread`, but unconditionally, since filtered rows may all come from one file."""
    return filtered_df.repartition(
        filtered_df.sparkSession.sparkContext.defaultParallelism, key
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    lookup_rows: int | None = None,
) -> DataFrame:
    """Left- or inner-join a narrow, materialized `lookup` with only a few rows per value of the first key.

    That key must not be null. If the lookup is too large to broadcast, only its hot-key entries are
    broadcast, so the matching rows avoid a shuffle. The lookup is counted unless `lookup_rows` is given.
    """
    join_keys = list(join_keys)
    if (lookup.count() if lookup_rows is None else lookup_rows) <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), join_keys, how)
    is_hot = F.col(join_keys[0]).isin(find_hot_keys(df, join_keys[0]))
    hot_joined = df.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), join_keys, how
    )
    return hot_joined.union(df.filter(~is_hot).join(lookup, join_keys, how))


def with_group_stats(
    df: DataFrame, group_stats: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Materialize `group_stats` (one narrow row per `key`) and join it to `df` using `join_lookup`."""
    group_stats, row_count = materialize_with_count(group_stats)
    return join_lookup(df, group_stats, [key], how, row_count)


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, hot: Sequence[Any], salt_by: str
) -> DataFrame:
    """Inner-join a lookup that is too wide or too large to broadcast, salting the `hot` keys to avoid skew.

    Hot-key rows are salted by a hash of `salt_by`, and their lookup entries are replicated for each salt.
    """
    if not hot:
        return df.join(lookup, key)
    num_salts = F.when(
        F.col(key).isin(hot), min(get_shuffle_partitions(df.sparkSession), MAX_SALTS)
    ).otherwise(1)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        df.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
        .join(salted_lookup, [key, "_salt"])
        .drop("_salt")
    )


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Return the values of `key` that would each fill more than half of an average shuffle partition.

    Fewer than `MAX_HOT_KEYS` values are returned. Rows are first counted by hash bucket, which shuffles
    very little data, and individual keys are counted only in buckets that exceed the threshold.
    """
    max_keys = min(2 * get_shuffle_partitions(df.sparkSession), MAX_HOT_KEYS)
    bucket = F.pmod(F.xxhash64(key), F.lit(4 * max_keys))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(sum(bucket_sizes.values()) // max_keys, MIN_HOT_ROWS)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    if not hot_buckets:
        return []
    key_counts = df.filter(bucket.isin(hot_buckets)).groupBy(key).count()
    return [row[key] for row in key_counts.filter(F.col("count") > threshold).collect()]
