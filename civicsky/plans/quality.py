"""Data quality checks for the mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.functions.stats import percent, total, sum_if


def _has_weather_match() -> Column:
    return F.col("temp_max_c").isNotNull()


def mart_checks(mart: DataFrame) -> DataFrame:
    """Return one row with row counts, the weather join and unknown-borough rates, and whether each meets its threshold."""
    is_unknown = F.col("borough") == rules.UNKNOWN_BOROUGH
    counts = mart.agg(
        F.count("*").alias("mart_rows"),
        F.nullifzero(F.count_if(_has_weather_match())).alias("rows_with_weather"),
        F.count_if(~_has_weather_match() & ~is_unknown).alias("unexpected_unmatched"),
        total("complaint_count").alias("clean_rows"),
        sum_if(is_unknown, "complaint_count").alias("unknown_rows"),
    )
    join_rate = percent(F.col("rows_with_weather"), F.col("mart_rows"))
    unknown_rate = percent(F.col("unknown_rows"), F.col("clean_rows"))
    return counts.select(
        "mart_rows",
        "rows_with_weather",
        join_rate.alias("pct_matched"),
        (join_rate > rules.MIN_JOIN_RATE).eqNullSafe(True).alias("join_rate_ok"),
        "unexpected_unmatched",
        "clean_rows",
        unknown_rate.alias("unknown_borough_pct"),
        (unknown_rate < rules.MAX_UNKNOWN_BOROUGH_RATE)
        .eqNullSafe(True)
        .alias("borough_rate_ok"),
    )


def find_unmatched_groups(mart: DataFrame, limit: int = 20) -> DataFrame:
    """Return the earliest borough-days with no temperature, with their counts of unmatched mart rows."""
    unmatched = (
        mart.filter(~_has_weather_match())
        .groupBy("borough", "complaint_date")
        .agg(F.count("*").alias("unmatched"))
    )
    return unmatched.orderBy("complaint_date", "borough").limit(limit)


def compute_join_rate_by_month(mart: DataFrame) -> DataFrame:
    """Compute the percentage of mart rows and of complaints matched to weather, per month and borough."""
    counts = mart.groupBy(
        F.trunc("complaint_date", "month").alias("month_start"), "borough"
    ).agg(
        F.count("*").alias("mart_rows"),
        F.count_if(_has_weather_match()).alias("matched_rows"),
        total("complaint_count").alias("complaints"),
        sum_if(_has_weather_match(), "complaint_count").alias("matched_complaints"),
    )
    return counts.withColumns(
        {
            "pct_rows": percent(F.col("matched_rows"), F.col("mart_rows")),
            "pct_complaints": percent(F.col("matched_complaints"), F.col("complaints")),
        }
    )
