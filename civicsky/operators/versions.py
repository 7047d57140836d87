"""Deduplication that keeps the latest delivery per key.

The latest delivery has the greatest `ingested_at`, with null sorting after every timestamp.
Rows from the same page share that timestamp, so the greater `ingest_id` breaks ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def recency(ingested_at: str = "ingested_at", ingest_id: str = "ingest_id") -> Column:
    """Return a sort key that is greater for more recent deliveries."""
    return F.struct(F.isnull(ingested_at).alias("undated"), ingested_at, ingest_id)


def latest_first_window(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by descending `recency`."""
    return Window.partitionBy(*keys).orderBy(
        F.desc_nulls_first("ingested_at"), F.desc("ingest_id")
    )


def latest_value(value: Column | str) -> Column:
    """Return an aggregate that takes `value` from the group's latest delivery, even if it is null."""
    return F.max_by(value, recency())


def newest_per_key(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest delivery for each key.

    Spark applies the rank limit in every map task before the shuffle (a partial WindowGroupLimit), so
    even a heavily skewed key shuffles only one row per task. Unused columns are pruned.
    """
    ranked = deliveries.withColumn(
        "_rank", F.row_number().over(latest_first_window(*keys))
    )
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def merge_latest(
    earlier: DataFrame, later: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two DataFrames, keeping the latest row per key. Keys must be unique and non-null in each.

    Equivalent to `newest_per_key` over both inputs, but uses a join so that a side bucketed by the keys
    is not shuffled. Unused columns are pruned.
    """
    earlier_recency, later_recency = (
        recency(f"{side}.ingested_at", f"{side}.ingest_id")
        for side in ("earlier", "later")
    )
    use_later = F.isnotnull(f"later.{keys[0]}") & (
        F.isnull(f"earlier.{keys[0]}") | (later_recency > earlier_recency)
    )

    def select_latest(name: str) -> Column:
        return (
            F.when(use_later, F.col(f"later.{name}"))
            .otherwise(F.col(f"earlier.{name}"))
            .alias(name)
        )

    join_condition = [F.col(f"earlier.{key}") == F.col(f"later.{key}") for key in keys]
    return (
        earlier.alias("earlier")
        .join(later.alias("later"), join_condition, "full")
        .select(*map(select_latest, earlier.columns))
    )


def newest_with_totals(
    deliveries: DataFrame, keys: Sequence[str], /, **totals: Column
) -> DataFrame:
    """Deduplicate like `newest_per_key`, but aggregate the `totals` columns over all of a key's deliveries."""
    latest_cols = [name for name in deliveries.columns if name not in (*keys, *totals)]
    payload_cols = [
        name for name in latest_cols if name not in ("ingested_at", "ingest_id")
    ]
    aggregated = deliveries.groupBy(*keys).agg(
        F.max(F.struct(recency().alias("recency"), *payload_cols)).alias("_newest"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    return aggregated.select("*", "_newest.*", "_newest.recency.*").select(
        *keys, *latest_cols, *totals
    )
