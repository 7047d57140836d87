"""Exact percentiles for groups of any size."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsky.operators.skew import materialize_lookup
from civicsky.scratch import materialize, releases_scratch

# Each log-scale histogram band is about 0.3% wide, so roughly 11,000 cover a millisecond to a century.
_BANDS_PER_DOUBLING = 256


@releases_scratch
def exact_percentiles(
    rows: DataFrame, group: str, value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return each group's `size` and a linearly interpolated percentile for each named fraction.

    Values must be positive; null keys form their own group. Spark's built-in `percentile` collects all
    distinct values of a group in one task. This function uses a histogram to find the few narrow bands
    containing the target ranks, then sorts only the distinct values in those bands.
    """
    values = materialize(rows.select(group, F.col(value).alias("value")))
    values = values.withColumn("band", F.floor(F.log2("value") * _BANDS_PER_DOUBLING))
    target_ranks = {
        name: (F.col("size") - 1) * float(fraction)
        for name, fraction in fractions.items()
    }

    bands = _with_rank_range(
        values.groupBy(group, "band").count(), [group], "band", F.lit(0)
    )
    contains_target_rank = reduce(
        or_, (_overlaps_rank(rank) for rank in target_ranks.values())
    )
    target_bands = (
        bands.withColumn("size", F.sum("count").over(Window.partitionBy(group)))
        .filter(contains_target_rank)
        .select(
            F.col(group).alias("wanted_group"),
            F.col("band").alias("wanted_band"),
            F.col("first").alias("band_start"),
            "size",
        )
    )
    join_condition = F.col(group).eqNullSafe(F.col("wanted_group")) & (
        F.col("band") == F.col("wanted_band")
    )
    candidates = (
        values.join(materialize_lookup(target_bands), join_condition)
        .groupBy(group, "size", "band_start", "value")
        .count()
    )
    ranked = _with_rank_range(
        candidates, [group, "band_start"], "value", F.col("band_start")
    )
    return ranked.groupBy(group, "size").agg(
        *(_interpolate_at_rank(rank).alias(name) for name, rank in target_ranks.items())
    )


def _with_rank_range(
    counts: DataFrame, group: list[str], order_by: str, offset: Column
) -> DataFrame:
    """Add the `first` and `last` rank that each row's `count` values occupy in the sorted group."""
    cumulative_count = F.sum("count").over(Window.partitionBy(*group).orderBy(order_by))
    return counts.withColumn("last", offset + cumulative_count - 1).withColumn(
        "first", F.col("last") - F.col("count") + 1
    )


def _overlaps_rank(rank: Column) -> Column:
    return (F.col("first") <= F.ceil(rank)) & (F.col("last") >= F.floor(rank))


def _interpolate_at_rank(rank: Column) -> Column:
    bounding_values = F.when(_overlaps_rank(rank), F.col("value"))
    lower = F.min(bounding_values)
    upper = F.max(bounding_values)
    return lower + (upper - lower) * (rank - F.floor(rank))
