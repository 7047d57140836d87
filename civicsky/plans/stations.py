"""Reliability metrics for weather stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.functions.stats import total
from civicsky.operators.days import window_by_day
from civicsky.operators.versions import latest_value
from civicsky.plans import weather


def find_outages(raw_weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Find each listed station's runs of consecutive days with no TMAX reading, within the data's date range."""
    readings = raw_weather.withColumn("day", weather.obs_date())
    date_range = readings.agg(
        F.struct(F.min("day").alias("first"), F.max("day").alias("last"))
    ).scalar()
    reported_days = (
        readings.filter((F.col("datatype") == "TMAX") & F.col("value").isNotNull())
        .select("station_id", "day")
        .distinct()
        .join(stations, "station_id")
    )
    # Add sentinel days just outside the date range so leading and trailing outages appear as ordinary gaps.
    sentinel_days = stations.withColumn("period", date_range).select(
        "station_id",
        "borough",
        F.explode(
            F.array(F.date_sub("period.first", 1), F.date_add("period.last", 1))
        ).alias("day"),
    )
    covered_days = reported_days.unionByName(sentinel_days).filter(
        F.col("day").isNotNull()
    )
    gaps = covered_days.select(
        "station_id",
        "borough",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub(F.lead("day").over(window_by_day("day", "station_id")), 1).alias(
            "gap_end"
        ),
    )
    return gaps.withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1).filter(
        F.col("gap_days") > 0
    )


def profile_reporting_quality(raw_weather: DataFrame) -> DataFrame:
    """Report first-ingestion lag and counts of revised and lowered readings per station and datatype."""
    readings = (
        weather.filter_complete_readings(raw_weather)
        .filter(F.col("ingested_at").isNotNull())
        .groupBy("station_id", "datatype", "obs_date")
        .agg(
            F.count("*").alias("deliveries"),
            (F.min("value") < F.max("value")).alias("revised"),
            (latest_value("value") < F.max("value")).alias("lowered"),
            F.datediff(F.to_date(F.min("ingested_at")), "obs_date").alias("lag_days"),
        )
    )
    return readings.groupBy("station_id", "datatype").agg(
        F.count("*").alias("readings"),
        total("deliveries").alias("deliveries"),
        F.count_if("revised").alias("revised"),
        F.count_if("lowered").alias("lowered"),
        F.avg("lag_days").alias("mean_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
    )


def measure_station_agreement(raw_weather: DataFrame) -> DataFrame:
    """Measure how far each station's readings deviate from the mean of the other stations on the same day.

    This approximates the expected error when a borough uses a neighbouring borough's weather.
    """
    readings = (
        weather.filter_complete_readings(raw_weather)
        .filter(F.col("datatype").isin(*rules.WEATHER_METRICS))
        .groupBy("station_id", "datatype", "obs_date")
        .agg(F.max("value").alias("value"))
    )
    daily_totals = readings.groupBy("datatype", "obs_date").agg(
        F.sum("value").alias("sum"), F.count("*").alias("stations")
    )
    leave_one_out_mean = (F.col("sum") - F.col("value")).cast("double") / (
        F.col("stations") - 1
    )
    difference = F.col("value") - leave_one_out_mean
    return (
        readings.join(
            daily_totals.filter(F.col("stations") > 1), ["datatype", "obs_date"]
        )
        .groupBy("station_id", "datatype")
        .agg(
            F.count("*").alias("days_compared"),
            F.avg(difference).alias("mean_difference"),
            F.avg(F.abs(difference)).alias("mean_distance"),
            F.max(F.abs(difference)).alias("max_distance"),
        )
    )
