"""Approximate aggregates with known error bounds from fixed-size sketches, and samples for manual review."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsky.functions.stats import total
from civicsky.functions.text import ascii_lower
from civicsky.plans import complaints
from civicsky.plans.resolution import PERCENTILES

# 2^14 registers: at most 16 kB per sketch and a standard error of 0.8%.
_KEY_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000

# With this many counters, the error of an estimated frequency is below 0.03% of the row count.
_FREQUENCY_COUNTERS = 10_000

# Pre-merge results in groups of this many tasks so that no single task receives the whole cluster's output.
_MERGE_FAN_IN = 256


def build_daily_key_sketches(raw_complaints: DataFrame) -> DataFrame:
    """Count the rows with non-null keys and build a HyperLogLog sketch of those keys per load date."""
    # Hash the keys first: the sketch ignores empty strings, which are valid keys here.
    key_sketch = F.hll_sketch_agg(F.xxhash64("unique_key"), _KEY_SKETCH_BITS)
    return (
        raw_complaints.filter(
            F.col("unique_key").isNotNull() & F.col("ingested_at").isNotNull()
        )
        .groupBy(F.to_date("ingested_at").alias("load_date"))
        .agg(F.count("*").alias("raw_rows"), key_sketch.alias("key_sketch"))
    )


def merge_key_sketches(sketches: DataFrame) -> DataFrame:
    """Merge `build_daily_key_sketches` output from multiple loads into one row per load date."""
    return sketches.groupBy("load_date").agg(
        total("raw_rows").alias("raw_rows"),
        F.hll_union_agg("key_sketch").alias("key_sketch"),
    )


def distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct key counts per month and overall, using only `build_daily_key_sketches` output."""
    period_counts = (
        sketches.withColumn("period", F.date_format("load_date", "yyyy-MM"))
        .rollup("period")
        .agg(
            total("raw_rows").alias("raw_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("key_sketch")).alias("distinct_keys"),
        )
    )
    return period_counts.fillna({"period": "All"})


def estimate_resolution_percentiles(staged: DataFrame) -> DataFrame:
    """Estimate the median and tail resolution times per borough and month."""
    estimates = F.percentile_approx(
        "resolution_hours", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        staged.filter(F.col("resolution_hours").isNotNull())
        .groupBy("borough", F.trunc("complaint_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("resolved"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def estimate_frequent_descriptors(
    staged: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return the descriptors whose estimated share of all non-blank descriptors is at least `min_share`.

    Each task builds one frequent-items sketch, which avoids shuffling rare descriptors to count them.
    """
    descriptors = staged.select(ascii_lower(F.trim("descriptor")).alias("text")).filter(
        F.col("text") != ""
    )
    max_items_tracked = F.lit(_FREQUENCY_COUNTERS)
    partial_sketches = (
        _with_merge_group(descriptors)
        .groupBy("bundle")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("text"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant to handle empty input: Spark cannot combine zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        total("total").alias("total"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(ceil(2 / min_share))
    )
    return (
        merged_sketch.select(F.inline(top_k), "total")
        .toDF("descriptor", "estimated_count", "total")
        .filter(F.col("estimated_count") >= F.col("total") * min_share)
    )


def sample_by_borough(
    versions: DataFrame, per_borough: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of up to `per_borough` rows from each borough, with sampling weights.

    `versions` is the output of `complaints.get_current_versions`. Rows with the smallest key hashes are
    selected, so the sample is independent of row order and each task emits only its local top rows.
    """
    df = versions.withColumn("borough", complaints.clean("borough"))
    sampled = _with_merge_group(df)
    for group_cols in (["borough", "bundle"], ["borough"]):
        sample_window = Window.partitionBy(*group_cols).orderBy(
            F.xxhash64(F.lit(seed), "unique_key"), "unique_key"
        )
        sampled = sampled.withColumn("draw", F.row_number().over(sample_window)).filter(
            F.col("draw") <= per_borough
        )
    # Counts every row. Referencing `complaint_type` makes both branches read the same columns and share a shuffle.
    row_count = F.count(F.coalesce("complaint_type", "unique_key"))
    weights = df.groupBy("borough").agg(
        F.greatest(row_count / per_borough, F.lit(1.0)).alias("weight")
    )
    # One weight per borough, so at most six rows are broadcast.
    return sampled.join(F.broadcast(weights), "borough").select(
        "unique_key",
        "borough",
        complaints.clean("complaint_type"),
        "created_at",
        "weight",
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("bundle", F.floor(F.spark_partition_id() / _MERGE_FAN_IN))
