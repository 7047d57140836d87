"""Queries for the metrics on the dashboard's tabs.

Queries that accept `**choice` can be filtered by the `borough`, `temp_category` and `precip_category` slicers.
"""

from pyspark.sql import DataFrame, SparkSession

from civicsky.plans import resolution, slicers, volume, weather_effects
from civicsky.plans.mart import BOROUGH_DAY, GRAIN
from civicsky.queries.inputs import Inputs


def executive_summary(
    spark: SparkSession, data_dir: str, **choice: str | None
) -> DataFrame:
    """Return summary metrics: total complaints, date range, daily average and busiest day."""
    return volume.executive_summary(
        Inputs(spark, data_dir).totals("complaint_date", **choice)
    )


def borough_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by complaint count and compute their shares of the total."""
    return volume.borough_breakdown(Inputs(spark, data_dir).totals("borough"))


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: every day in the complaint date range with its week, month and weekday."""
    return volume.build_date_dimension(Inputs(spark, data_dir).totals("complaint_date"))


def daily_trend(spark: SparkSession, data_dir: str, **choice: str | None) -> DataFrame:
    """Compute daily complaint counts and a running total, with missing dates zero-filled."""
    return volume.daily_trend(
        Inputs(spark, data_dir).totals("complaint_date", **choice)
    )


def rolling_7d_average(
    spark: SparkSession, data_dir: str, **choice: str | None
) -> DataFrame:
    """Compute the trailing 7-day mean of daily counts; days without complaints are excluded, not counted as 0."""
    return volume.compute_rolling_7d_mean(
        Inputs(spark, data_dir).totals("complaint_date", **choice)
    )


def rolling_7d_by_borough_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 7-day mean per borough and complaint type."""
    return volume.compute_rolling_7d_mean_by_series(
        Inputs(spark, data_dir).totals(*GRAIN)
    )


def complaints_by_weekday(
    spark: SparkSession, data_dir: str, **choice: str | None
) -> DataFrame:
    """Aggregate complaints by borough and day of week, flagging each borough's busiest day."""
    return volume.by_weekday(Inputs(spark, data_dir).totals(*BOROUGH_DAY, **choice))


def type_borough_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot complaint counts into one row per type and one column for each of the five boroughs."""
    return volume.type_borough_matrix(
        Inputs(spark, data_dir).totals("borough", "complaint_type")
    )


def top_type_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent complaint type in each borough."""
    return volume.get_top_type_per_borough(
        Inputs(spark, data_dir).totals("borough", "complaint_type")
    )


def resolution_by_borough(
    spark: SparkSession, data_dir: str, **choice: str | None
) -> DataFrame:
    """Compute the mean resolution time per borough."""
    return resolution.by_borough(Inputs(spark, data_dir).totals("borough", **choice))


def slowest_types(
    spark: SparkSession, data_dir: str, **choice: str | None
) -> DataFrame:
    """Return the ten complaint types with the longest resolution times."""
    return resolution.slowest_types(
        Inputs(spark, data_dir).totals("complaint_type", **choice)
    )


def sliced_type_totals(
    spark: SparkSession,
    data_dir: str,
    borough: str | None = "Brooklyn",
    temp_category: str | None = "Cool (5–18°C)",
    precip_category: str | None = "Dry",
) -> DataFrame:
    """Count complaints by type in the materialized mart for the given slicer values; None disables a slicer."""
    return slicers.compute_type_totals(
        Inputs(spark, data_dir).stored_mart(), borough, temp_category, precip_category
    )


def slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for every combination of the borough, temperature and precipitation slicers."""
    return slicers.build_slicer_cube(Inputs(spark, data_dir).mart())


def serve_dashboard(
    spark: SparkSession, data_dir: str, **choice: str | None
) -> DataFrame:
    """Build trend, weekday and resolution chart data from the materialized mart, for one or all slicer combinations."""
    return slicers.build_chart_data(Inputs(spark, data_dir).stored_mart(), **choice)


def weather_vs_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaint count, temperature and precipitation for each borough-day."""
    return weather_effects.borough_days(Inputs(spark, data_dir).mart(BOROUGH_DAY))


def volume_by_temp_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total complaints and the borough-day mean for each temperature bucket."""
    return weather_effects.volume_by_temperature(
        Inputs(spark, data_dir).mart(BOROUGH_DAY)
    )


def volume_by_precip_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total complaints and the borough-day mean for each precipitation bucket."""
    return weather_effects.volume_by_precipitation(
        Inputs(spark, data_dir).mart(BOROUGH_DAY)
    )


def weather_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each borough's daily complaint count with temperature and with precipitation."""
    return weather_effects.compute_volume_correlation(
        Inputs(spark, data_dir).mart(BOROUGH_DAY)
    )


def type_by_temp_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complaint type's share and lift per temperature bucket."""
    return weather_effects.compute_type_mix_by_temperature(
        Inputs(spark, data_dir).mart()
    )


def weather_complaint_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard index per temperature bucket: total complaints divided by the mean count per mart row."""
    return weather_effects.compute_complaint_index(Inputs(spark, data_dir).mart())


def weather_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each borough-day's complaint count by the mean of its temperature bucket."""
    return weather_effects.compute_adjusted_index(
        Inputs(spark, data_dir).mart(BOROUGH_DAY)
    )
