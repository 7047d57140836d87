"""Mergeable quantile sketches with bounded relative error, stored as DataFrame rows.

A sketch is a histogram of non-negative values with logarithmically spaced buckets. Merging sums the counts,
so no sampling is needed, Spark can pre-aggregate before the shuffle, and the result is independent of row
order and partitioning. A sketch of values below 2**31 has fewer than 1,600 rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

# Smaller values are clamped to this minimum.
MIN_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketches(
    df: DataFrame, keys: Sequence[str], value_col: Column | str
) -> DataFrame:
    """Build one sketch of `value_col` per group, ignoring nulls. Returns the keys, `bucket` and `count`."""
    bucket = F.ceil(
        F.log(F.greatest(value_col, F.lit(MIN_VALUE))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(F.isnotnull(value_col)).groupBy(*keys, bucket.alias("bucket")).count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total `count` and one named quantile column per entry in `probabilities`.

    Each quantile estimates the smallest value whose cumulative fraction is at least the given probability.
    """
    window = Window.partitionBy(*keys)
    bucket_value = (
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (1 + _BUCKET_GROWTH_FACTOR)
    )
    return (
        sketches.withColumn(
            "reached",
            F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window),
        )
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            *(
                F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
                for name, probability in probabilities.items()
            ),
        )
    )
