"""Data quality queries for the feeds, the raw tables and the mart."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsky.operators.frames import union_by_name
from civicsky.plans import (
    deliveries,
    estimates,
    feeds,
    paging,
    profiling,
    quality,
    repairs,
    resolution,
    stations,
)
from civicsky.queries.inputs import Inputs
from civicsky.sources import complaint_feed


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the mart's size, weather join rate and unknown-borough rate against their targets."""
    return quality.mart_checks(Inputs(spark, data_dir).mart())


def unmatched_weather_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 borough-days whose mart rows have no matching temperature."""
    return quality.find_unmatched_groups(Inputs(spark, data_dir).mart())


def join_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weather join rate per month and borough, by mart rows and by complaints."""
    return quality.compute_join_rate_by_month(Inputs(spark, data_dir).mart())


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count both feeds' landed responses per day by outcome: usable, empty, malformed or failed."""
    return feeds.audit_landed_responses(*Inputs(spark, data_dir).landed())


def date_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming complaints with a future, unparseable or missing filing date, per fetch day."""
    return feeds.count_date_flags(
        complaint_feed.records(complaint_feed.parse(Inputs(spark, data_dir).pages()))
    )


def paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages and complaints duplicated or skipped by offset pagination, per fetch attempt."""
    return paging.audit(Inputs(spark, data_dir).pages())


def paging_completeness(
    spark: SparkSession, data_dir: str, page_size: int = 40
) -> DataFrame:
    """Report whether each attempt read the whole feed at `page_size` records per page, and where to resume if not."""
    return paging.check_completeness(Inputs(spark, data_dir).pages(), page_size)


def truncated_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily and backfill weather responses that contain fewer results than their reported count."""
    inputs = Inputs(spark, data_dir)
    tables = ("weather_responses", "weather_backfills")
    responses_df = union_by_name(
        *(inputs.responses(name).withColumn("source", F.lit(name)) for name in tables)
    )
    return feeds.find_truncated_responses(responses_df, inputs.read("stations"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the complaint feed's fields and data types with the fixed schema."""
    return feeds.detect_schema_drift(Inputs(spark, data_dir).pages())


def staging_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw complaints that staging keeps or drops per load day, with the drop reasons."""
    return profiling.build_staging_funnel(
        Inputs(spark, data_dir).read("raw_complaints")
    )


def field_validity_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile invalid boroughs, ZIP codes, coordinates and closing dates by agency."""
    return profiling.profile_field_validity_by_agency(
        Inputs(spark, data_dir).read("raw_complaints")
    )


def status_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reopened complaints and statuses inconsistent with the closing time, by agency."""
    return profiling.count_status_inconsistencies(
        Inputs(spark, data_dir).read("raw_complaints")
    )


def borough_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw borough value with its normalized name, to find unmapped spellings."""
    return profiling.profile_borough_spellings(
        Inputs(spark, data_dir).read("raw_complaints")
    )


def type_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw spellings of each normalized complaint type and report the most frequent."""
    return profiling.profile_type_spellings(
        Inputs(spark, data_dir).read("raw_complaints")
    )


def infer_unknown_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each missing borough from the most frequent borough among complaints in the same ZIP code."""
    return repairs.infer_unknown_borough(
        Inputs(spark, data_dir).staged(["unique_key", "borough", "zip_code"])
    )


def join_rate_after_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much inferring boroughs and interpolating highs would raise the monthly weather join rate."""
    inputs = Inputs(spark, data_dir)
    totals_df = inputs.totals("complaint_date", "borough", "zip_code")
    return repairs.compute_join_rate_after_repairs(totals_df, inputs.daily_weather())


def repeated_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how often complaint keys are duplicated, their versions differ, and the latest versions tie."""
    return deliveries.profile_duplicate_keys(
        Inputs(spark, data_dir).read("raw_complaints")
    )


def complaint_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each complaint's status history, with validity periods, from its ingested versions."""
    return deliveries.build_status_history(
        Inputs(spark, data_dir).read("raw_complaints")
    )


def complaint_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days from filing to first ingestion, to choose a lookback that misses few complaints."""
    return deliveries.compute_arrival_lag(
        Inputs(spark, data_dir).read("raw_complaints")
    )


def closings_by_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the closures each lookback would capture, and how much missing the rest understates resolution times."""
    columns = ["created_at", "closed_at", "resolution_hours"]
    return resolution.summarize_closures_by_lookback(
        Inputs(spark, data_dir).staged(columns)
    )


def mart_restatements(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Find mart counts changed by late-arriving or corrected records since `cut_off`."""
    return deliveries.find_restatements(
        Inputs(spark, data_dir).read("raw_complaints"), cut_off
    )


def station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of consecutive days with no maximum temperature reading."""
    inputs = Inputs(spark, data_dir)
    return stations.find_outages(inputs.read("raw_weather"), inputs.read("stations"))


def station_reporting_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each station's reporting lag and revision frequency, including downward revisions."""
    return stations.profile_reporting_quality(
        Inputs(spark, data_dir).read("raw_weather")
    )


def station_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between stations, to assess whether a neighbouring borough's weather is a reliable proxy."""
    return stations.measure_station_agreement(
        Inputs(spark, data_dir).read("raw_weather")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 200 cleaned complaints per borough for manual review."""
    return estimates.sample_by_borough(Inputs(spark, data_dir).versions())
