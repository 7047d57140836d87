"""Queries for the dashboard's health tab: run log summaries and reconciliation against the raw tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.functions.stats import total
from civicsky.functions.text import standard_borough
from civicsky.functions.times import (
    format_display_time,
    truncate_to_hour,
    parse_timestamp,
)
from civicsky.operators.days import forward_fill_days
from civicsky.operators.frames import union_by_name


def last_runs(run_log: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recent runs, numbered from 1. Runs with a null `ran_at` sort first for visibility."""
    order_by = (F.desc_nulls_first("ran_at"), F.desc("run_id"))
    latest_runs = run_log.orderBy(*order_by).limit(limit)
    return latest_runs.withColumn(
        "recency", F.row_number().over(Window.orderBy(*order_by))
    )


def build_last_run_card(run_log: DataFrame) -> DataFrame:
    """Return one row with the formatted last run time, the run count and the total rows loaded."""
    return run_log.agg(
        format_display_time(F.max("ran_at")).alias("last_run"),
        F.count("*").alias("runs"),
        total("rows_complaints").alias("total_complaint_rows"),
        total("rows_weather").alias("total_weather_rows"),
    )


def find_missed_run_days(run_log: DataFrame, raw_complaints: DataFrame) -> DataFrame:
    """Return the dates missing between logged runs, with counts of orphan rows left by failed runs."""
    run_days = (
        run_log.filter(F.col("ran_at").isNotNull())
        .groupBy(F.to_date("ran_at").alias("run_date"))
        .agg(F.max("ran_at").alias("last_success"))
    )
    missed_days = forward_fill_days(run_days, "run_date").filter(
        F.col("calendar_day") > F.col("run_date")
    )
    load_counts = _count_rows_per_load_day(raw_complaints, "rows")
    return missed_days.join(
        load_counts, F.col("calendar_day") == F.col("load_date"), "left"
    ).select(
        F.col("calendar_day").alias("missed_date"),
        "last_success",
        F.datediff("calendar_day", "run_date").alias("days_since"),
        F.zeroifnull("rows").alias("orphan_rows"),
    )


def reconcile_row_counts(
    run_log: DataFrame, raw_complaints: DataFrame, raw_weather: DataFrame
) -> DataFrame:
    """Compare daily row counts in the run log with those in the raw tables."""
    logged_counts = run_log.filter(F.col("ran_at").isNotNull()).select(
        F.to_date("ran_at").alias("load_date"),
        F.lit(1).alias("runs"),
        F.col("rows_complaints").alias("logged_complaints"),
        F.col("rows_weather").alias("logged_weather"),
    )
    all_counts = union_by_name(
        logged_counts,
        _count_rows_per_load_day(raw_complaints, "stored_complaints"),
        _count_rows_per_load_day(raw_weather, "stored_weather"),
    )
    metric_cols = (
        "runs",
        "logged_complaints",
        "stored_complaints",
        "logged_weather",
        "stored_weather",
    )
    daily_counts = all_counts.groupBy("load_date").agg(
        *(total(name).alias(name) for name in metric_cols)
    )
    complaints_match = F.col("logged_complaints") == F.col("stored_complaints")
    return daily_counts.withColumn(
        "balanced",
        complaints_match & (F.col("logged_weather") == F.col("stored_weather")),
    )


def count_hourly_invalid_rows(raw_complaints: DataFrame) -> DataFrame:
    """Count rows with a null key, invalid date or unknown borough per ingestion hour. Also supports streaming."""
    hourly_counts = (
        raw_complaints.filter(F.col("ingested_at").isNotNull())
        .groupBy(truncate_to_hour(F.col("ingested_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(F.col("unique_key").isNull()).alias("no_key"),
            F.count_if(parse_timestamp(F.col("created_date")).isNull()).alias(
                "bad_date"
            ),
            F.count_if(
                standard_borough(F.col("borough")) == rules.UNKNOWN_BOROUGH
            ).alias("unknown_borough"),
        )
    )
    threshold_reached = (
        F.col("unknown_borough") * 100
        >= F.col("raw_rows") * rules.MAX_UNKNOWN_BOROUGH_RATE
    )
    return hourly_counts.withColumn("borough_alert", threshold_reached)


def _count_rows_per_load_day(raw: DataFrame, output_col: str) -> DataFrame:
    timestamped = raw.filter(F.col("ingested_at").isNotNull())
    return timestamped.groupBy(F.to_date("ingested_at").alias("load_date")).agg(
        F.count("*").alias(output_col)
    )
