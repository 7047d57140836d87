"""Global ordering operations that avoid moving all rows into a single window partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsky.scratch import materialize
from civicsky.session import get_shuffle_partitions


def with_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by `order_by` into roughly equal blocks and add the partition ID as `block`.

    There are no more blocks than shuffle partitions. Range boundaries are nondeterministic, so
    materialize the result before using it more than once.
    """
    return df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())


def repartition_round_robin(df: DataFrame, id_col: str) -> DataFrame:
    """Assign consecutive integer IDs to partitions round-robin, avoiding skew from hash collisions."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), id_col)


def with_exclusive_prefix_sum(
    df: DataFrame, value_col: str, *order_by: Column | str
) -> DataFrame:
    """Add `sum_before`, the sum of `value_col` over all preceding rows. `order_by` must have no ties.

    `df` is read twice, once to sample range boundaries, so it should be materialized or cheap to compute.
    """
    blocks = materialize(with_range_blocks(df, *order_by))
    # One row per block, so the partition count bounds the size of the window and the broadcast.
    sums = blocks.groupBy("block").agg(F.sum(value_col).alias("sum"))
    offsets = sums.select(
        "block",
        (F.sum("sum").over(Window.orderBy("block")) - F.col("sum")).alias("shift"),
    )
    local_prefix_sum = F.sum(value_col).over(
        Window.partitionBy("block").orderBy(*order_by)
    ) - F.col(value_col)
    with_offsets = blocks.join(F.broadcast(offsets), "block")
    return with_offsets.select(
        *df.columns, (F.col("shift") + local_prefix_sum).alias("sum_before")
    )


def with_row_index(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a contiguous, zero-based `row_index` and the row count `row_total`. `order_by` must have no ties.

    `df` is read twice, once to sample range boundaries, so it should be materialized or cheap to compute.
    """
    blocks = materialize(
        with_range_blocks(df, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("serial", F.monotonically_increasing_id())
    )
    # One row per block, so the partition count bounds the size of the window and the broadcast.
    block_stats = blocks.groupBy("block").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    block_window = Window.orderBy("block")
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = block_stats.select(
        "block",
        (F.sum("size").over(block_window) - 1 - F.col("last_serial")).alias("shift"),
        F.sum("size").over(unbounded_window).alias("row_total"),
    )
    return blocks.join(F.broadcast(offsets), "block").select(
        *df.columns, (F.col("serial") + F.col("shift")).alias("row_index"), "row_total"
    )
