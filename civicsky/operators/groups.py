"""Shares and ranks within groups that may be too large for a single window partition.

Complaint types and spellings are free text, so their cardinality per group is unbounded. These
functions read their input twice; if the input is an aggregate, Spark reuses its shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_share(df: DataFrame, count_col: str, within: str) -> DataFrame:
    """Add `share`, the row's `count_col` as a fraction of its group total.

    The totals are broadcast, so `within` must be a non-null column with inherently low cardinality.
    """
    group_totals = df.groupBy(within).agg(F.sum(count_col).alias("_sum"))
    return df.join(F.broadcast(group_totals), within).select(
        *df.columns, F.try_divide(count_col, "_sum").alias("share")
    )


def with_rank(df: DataFrame, count_col: str, within: str, name: str) -> DataFrame:
    """Add the rank by descending `count_col` within each non-null group; ties share a rank.

    The window runs over a group's distinct counts. If they sum to N, there are at most sqrt(2N) of them.
    """
    preceding = (
        Window.partitionBy(within)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ties = df.groupBy(within, count_col).agg(F.count("*").alias("_tied"))
    ranks = ties.select(
        within,
        count_col,
        (F.zeroifnull(F.sum("_tied").over(preceding)) + 1).cast("int").alias(name),
    )
    return df.join(ranks, [within, count_col]).select(*df.columns, name)
