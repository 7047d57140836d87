"""Collapse each key's repeated deliveries into validity intervals of unchanged state (SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsky.operators.ordering import repartition_round_robin, with_range_blocks
from civicsky.operators.skew import find_hot_keys
from civicsky.scratch import materialize

_INGESTION_ORDER = ("ingested_at", "ingest_id")


def build_state_intervals(
    deliveries: DataFrame, key: str, state_cols: Sequence[str]
) -> DataFrame:
    """Return one interval per run of a key's consecutive deliveries with identical `state_cols`.

    `key` and `ingested_at` must not be null. `version` numbers the intervals per key, `valid_to` is
    the next interval's `valid_from`, and the `deliveries` column is the interval's row count.

    Non-skewed keys use one window partition each. Hot keys are range-partitioned into blocks that are
    processed in parallel, after which only the intervals at block boundaries need to be merged.
    """
    df = deliveries.select(key, *_INGESTION_ORDER, F.struct(*state_cols).alias("state"))
    hot_keys = find_hot_keys(df, key)
    is_hot = F.col(key).isin(hot_keys)
    intervals = _build_intervals_per_group(df.filter(~is_hot), key)
    if hot_keys:
        blocks = repartition_round_robin(
            with_range_blocks(df.filter(is_hot), key, *_INGESTION_ORDER), "block"
        )
        block_intervals = materialize(_build_intervals_per_group(blocks, key, "block"))
        intervals = intervals.unionByName(_merge_block_intervals(block_intervals, key))
    return intervals.select(
        key, "version", "state.*", "valid_from", "valid_to", "deliveries"
    )


def _build_intervals_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
    group_window = Window.partitionBy(*group_cols).orderBy(*_INGESTION_ORDER)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interval_starts = df.select(
        "*",
        F.row_number().over(group_window).alias("place"),
        F.count("*").over(unbounded_window).alias("size"),
        F.lag("state").over(group_window).eqNullSafe(F.col("state")).alias("repeats"),
    ).filter(~F.col("repeats"))
    next_start_position = F.coalesce(
        F.lead("place").over(group_window), F.col("size") + 1
    )
    return interval_starts.select(
        *group_cols,
        F.row_number().over(group_window).alias("version"),
        "state",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(group_window).alias("valid_to"),
        (next_start_position - F.col("place")).alias("deliveries"),
    )


def _merge_block_intervals(block_intervals: DataFrame, key: str) -> DataFrame:
    """Renumber per-block intervals across each key, merging those that span a block boundary."""
    is_first = F.col("version") == 1
    is_boundary = is_first | F.col("valid_to").isNull()
    key_window = Window.partitionBy(key).orderBy("block", "version")
    is_continuation = F.lag("state").over(key_window).eqNullSafe(F.col("state"))
    version_increment = F.when(is_first, (~is_continuation).cast("int")).otherwise(
        F.col("version") - 1
    )

    # At most two rows per block and hot key, which bounds the window and the broadcast below.
    boundary_intervals = (
        block_intervals.filter(is_boundary)
        .withColumn("advance", version_increment)
        .withColumn("overall", F.sum("advance").over(key_window).cast("int"))
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(key_window))
        )
    )
    merged_intervals = boundary_intervals.groupBy(
        key, F.col("overall").alias("version"), "state"
    ).agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "block").alias("valid_to"),
        F.sum("deliveries").alias("deliveries"),
    )
    offsets = boundary_intervals.filter(is_first).select(
        key, "block", (F.col("overall") - 1).alias("shift")
    )
    interior_intervals = (
        block_intervals.filter(~is_boundary)
        .join(F.broadcast(offsets), [key, "block"])
        .withColumn("version", F.col("version") + F.col("shift"))
    )
    return merged_intervals.unionByName(interior_intervals.drop("block", "shift"))
