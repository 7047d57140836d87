"""Analysis of repeated complaint deliveries: status history, duplicates, arrival lag and restatements."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsky import schemas
from civicsky.functions.stats import sum_over_group
from civicsky.functions.times import timestamp_ntz_literal
from civicsky.operators.stretches import build_state_intervals
from civicsky.operators.versions import latest_value, recency
from civicsky.plans import complaints, mart


def build_status_history(raw: DataFrame) -> DataFrame:
    """Build the intervals during which each complaint's status and closing date were unchanged."""
    timestamped = complaints.filter_non_null_keys(raw).filter(
        F.col("ingested_at").isNotNull()
    )
    return build_state_intervals(timestamped, "unique_key", ["status", "closed_date"])


def profile_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Count keys by number of deliveries, including how many changed or have a tie for latest `ingested_at`.

    Deliveries of a key are compared by a 64-bit fingerprint to avoid shuffling their text columns.
    """
    # xxhash64 skips nulls, so include a null indicator for each field.
    fingerprint = F.xxhash64(
        *schemas.COMPLAINT_DETAILS, *map(F.isnull, schemas.COMPLAINT_DETAILS)
    )
    # The latest `ingested_at` is tied if and only if reversing the ID tiebreaker selects a different row.
    reverse_tiebreak_key = F.struct(
        F.isnull("ingested_at"), "ingested_at", F.bitwise_not("ingest_id")
    )
    key_stats = (
        complaints.filter_non_null_keys(raw)
        .withColumn("content", fingerprint)
        .groupBy("unique_key")
        .agg(
            F.count("*").alias("deliveries"),
            (F.min("content") != F.max("content")).alias("changed"),
            (
                latest_value("ingest_id") != F.max_by("ingest_id", reverse_tiebreak_key)
            ).alias("tied"),
        )
    )
    return key_stats.groupBy("deliveries").agg(
        F.count("*").alias("key_count"),
        F.count_if("changed").alias("changed_keys"),
        F.count_if("tied").alias("tied_keys"),
    )


def compute_arrival_lag(raw: DataFrame) -> DataFrame:
    """Count complaints by days from filing to first ingestion, with the cumulative share."""
    first_arrivals = (
        complaints.parsed(complaints.filter_non_null_keys(raw))
        .groupBy("unique_key")
        .agg(
            latest_value("created_at").alias("created_at"),
            F.min("ingested_at").alias("first_seen"),
        )
        .filter(complaints.in_scope() & F.col("first_seen").isNotNull())
    )
    lag_days = F.datediff(F.to_date("first_seen"), F.to_date("created_at")).alias(
        "lag_days"
    )
    histogram = first_arrivals.groupBy(lag_days).agg(F.count("*").alias("complaints"))
    # One row per distinct lag, so the date range bounds this unpartitioned window.
    cumulative_count = F.sum("complaints").over(Window.orderBy("lag_days"))
    return histogram.withColumn(
        "cumulative_share", cumulative_count / sum_over_group("complaints")
    )


def find_restatements(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the mart groups dated before `cutoff` whose current count differs from the count as of `cutoff`.

    A single shuffle finds both the as-of version and the current version of each complaint.
    """
    source_cols = ("created_at", "borough", "complaint_type")
    as_of_recency = F.when(
        F.col("ingested_at") < timestamp_ntz_literal(cutoff), recency()
    )
    version_pairs = (
        complaints.parsed(complaints.filter_non_null_keys(raw))
        .groupBy("unique_key")
        .agg(
            F.max_by(
                F.struct(F.lit(True).alias("is_then"), *source_cols), as_of_recency
            ).alias("then"),
            latest_value(F.struct(F.lit(False).alias("is_then"), *source_cols)).alias(
                "now"
            ),
        )
    )
    day_start = F.to_date("created_at").cast("timestamp_ntz")
    versions = version_pairs.select(F.inline(F.array("then", "now"))).filter(
        complaints.in_scope() & (day_start < timestamp_ntz_literal(cutoff))
    )
    counts = complaints.aggregate_by_staged_columns(
        versions,
        mart.GRAIN,
        F.count_if("is_then").alias("count_then"),
        F.count_if(~F.col("is_then")).alias("count_now"),
    )
    return counts.withColumn(
        "difference", F.col("count_now") - F.col("count_then")
    ).filter("difference != 0")
