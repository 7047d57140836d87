"""Analytical queries beyond the dashboard: weather effects, trends, backlogs, geospatial and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from civicsky.jobs import review
from civicsky.plans import (
    estimates,
    places,
    resolution,
    survival,
    volume,
    weather_effects,
)
from civicsky.plans.mart import BOROUGH_DAY
from civicsky.queries.inputs import Inputs


def type_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each complaint type's volume with temperature, precipitation, snowfall and wind, per borough."""
    return weather_effects.compute_type_correlation(
        Inputs(spark, data_dir).stored_mart()
    )


def lagged_rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of rain on complaint volume at lags of 0 to 3 days."""
    inputs = Inputs(spark, data_dir)
    return weather_effects.compute_lagged_rain_effect(
        inputs.totals(*BOROUGH_DAY), inputs.daily_weather()
    )


def temperature_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each borough's heat waves and cold spells and count the complaints filed during them."""
    inputs = Inputs(spark, data_dir)
    return weather_effects.find_temperature_spells(
        inputs.totals(*BOROUGH_DAY), inputs.daily_weather()
    )


def resolution_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare resolution times of complaints filed on rainy days with the baseline for their type."""
    return resolution.compare_by_weather(Inputs(spark, data_dir).mart())


def resolution_percentiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of resolution time per complaint type."""
    return resolution.compute_percentiles_by_type(
        Inputs(spark, data_dir).staged(["complaint_type", "resolution_hours"])
    )


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each type's survival curve (share still open by age), including unresolved complaints."""
    return survival.estimate_survival_curve(
        Inputs(spark, data_dir).read("raw_complaints")
    )


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open complaints per borough at the end of each day."""
    return resolution.compute_open_backlog(
        Inputs(spark, data_dir).staged(["borough", "created_at", "closed_at"])
    )


def volume_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a complaint type spikes above its trailing mean, with their weather."""
    return weather_effects.find_spike_days(Inputs(spark, data_dir).mart())


def monthly_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complaint type's monthly count, rank and month-over-month growth."""
    return volume.compute_monthly_type_trend(
        Inputs(spark, data_dir).totals("complaint_date", "complaint_type")
    )


def top_types_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent complaint types per ZIP code."""
    return volume.get_top_types_per_zip(
        Inputs(spark, data_dir).totals("zip_code", "complaint_type")
    )


def repeat_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates with different keys: the same type and coordinates within a short interval."""
    return places.find_repeat_submissions(Inputs(spark, data_dir).versions())


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster connected grid cells with high complaint counts into hotspots."""
    return places.find_hotspots(Inputs(spark, data_dir).versions())


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct complaints ingested per month from stored daily sketches."""
    return estimates.distinct_keys(
        review.update_key_sketches(Inputs(spark, data_dir).warehouse())
    )


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail resolution times per borough and month, with at most 0.1% rank error."""
    return estimates.estimate_resolution_percentiles(
        Inputs(spark, data_dir).staged([*BOROUGH_DAY, "resolution_hours"])
    )


def approx_frequent_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptors that appear in roughly 0.5% or more of complaints, with estimated counts."""
    return estimates.estimate_frequent_descriptors(
        Inputs(spark, data_dir).staged(["descriptor"])
    )
