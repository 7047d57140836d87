"""Weather staging: deduplicate and pivot raw readings into one row per borough and day."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky import rules, schemas
from civicsky.functions.reuse import built_once
from civicsky.functions.times import parse_day
from civicsky.operators.days import window_by_day, forward_fill_days
from civicsky.operators.frames import union_by_name
from civicsky.operators.versions import recency

VIEW_NAME = "stg_weather_daily"

METRICS = (
    "temp_max_c",
    "temp_min_c",
    "temp_avg_c",
    "precipitation_mm",
    "snowfall_mm",
    "wind_speed_ms",
)


@built_once
def obs_date() -> Column:
    """Parse the raw `date` column, returning null for invalid dates."""
    return parse_day(F.col("date")).alias("obs_date")


def stage(raw: DataFrame) -> DataFrame:
    """Aggregate daily weather per borough, taking each metric's maximum across its stations and all revisions.

    `raw` may be a streaming DataFrame. The result has at most five rows per calendar day.
    """
    daily_max = (
        _filter_covering_stations(raw)
        .groupBy("station_name", "date")
        .agg(*_pivot_metrics(F.max))
    )
    avg_temp = ((F.col("temp_max_c") + F.col("temp_min_c")) / 2).cast(
        schemas.READING_TYPE
    )
    return _explode_by_borough(daily_max.withColumn("temp_avg_c", avg_temp), *METRICS)


def greatest_readings(*raw: DataFrame) -> DataFrame:
    """Pre-aggregate raw rows or earlier results for `stage`, keeping the maximum per borough, day and datatype."""
    readings = _filter_covering_stations(union_by_name(*raw))
    return readings.groupBy("station_name", "date", "datatype").agg(
        F.max("value").alias("value")
    )


def stage_station_mean(raw: DataFrame) -> DataFrame:
    """Like `stage`, but average the stations' latest values so that downward corrections take effect."""
    latest_value = F.max_by("value", F.when(F.col("value").isNotNull(), recency()))
    daily_mean = (
        _filter_covering_stations(raw)
        .groupBy("station_name", "date", "datatype", "station_id")
        .agg(latest_value.cast("decimal(30,20)").alias("value"))
        .groupBy("station_name", "date")
        .agg(*_pivot_metrics(F.avg))
    )
    return _explode_by_borough(
        daily_mean,
        *(F.col(name).cast("double") for name in rules.WEATHER_METRICS.values())
    )


def aggregate_station_days(raw: DataFrame) -> DataFrame:
    """Compute each metric's daily maximum as in `stage`, but per station instead of per borough."""
    daily_max = (
        _filter_covering_stations(raw)
        .groupBy("station_id", "date")
        .agg(*_pivot_metrics(F.max))
    )
    return daily_max.select(
        "station_id", obs_date(), *rules.WEATHER_METRICS.values()
    ).dropna(subset="obs_date")


def filter_complete_readings(raw: DataFrame) -> DataFrame:
    """Add `obs_date` and drop rows missing a station, datatype, value or valid date."""
    return raw.select("*", obs_date()).dropna(
        subset=["station_id", "datatype", "value", "obs_date"]
    )


def interpolate_highs(daily_weather: DataFrame) -> DataFrame:
    """Linearly interpolate missing daily highs between each borough's first and last reading."""
    borough_window = window_by_day("obs_date", "borough")
    observed_highs = daily_weather.filter(F.col("temp_max_c").isNotNull()).select(
        "borough",
        "obs_date",
        "temp_max_c",
        (F.lead("temp_max_c").over(borough_window) - F.col("temp_max_c"))
        .cast("double")
        .alias("rise"),
        F.datediff(F.lead("obs_date").over(borough_window), "obs_date").alias("run"),
    )
    elapsed_days = F.datediff("calendar_day", "obs_date")
    temp_delta = F.when(
        elapsed_days > 0, F.col("rise") * elapsed_days / F.col("run")
    ).otherwise(0.0)
    return forward_fill_days(observed_highs, "obs_date", "borough").select(
        "borough",
        F.col("calendar_day").alias("obs_date"),
        (F.col("temp_max_c").cast("double") + temp_delta).alias("temp_max_c"),
        (elapsed_days > 0).alias("filled"),
    )


def _filter_covering_stations(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("station_name").isin(*rules.WEATHER_COVERAGE))


def _explode_by_borough(station_days: DataFrame, *metrics: Column | str) -> DataFrame:
    """Explode each row into one row per covered borough, in a single pass instead of a union per borough."""
    borough_days = station_days.select(_explode_borough_days(), *metrics)
    return borough_days.filter(F.col("obs_date").isNotNull())


@built_once
def _pivot_metrics(aggregate: Callable[[Column], Column]) -> tuple[Column, ...]:
    return tuple(
        aggregate(F.when(F.col("datatype") == datatype, F.col("value"))).alias(name)
        for datatype, name in rules.WEATHER_METRICS.items()
    )


@built_once
def _explode_borough_days() -> Column:
    # Emitting the date from the generator parses it once per group: predicate pushdown cannot move it to the scan.
    def build_borough_structs(boroughs: Sequence[str]) -> Column:
        return F.array(
            *(
                F.struct(F.lit(borough).alias("borough"), obs_date())
                for borough in boroughs
            )
        )

    station = F.col("station_name")
    cases = (
        F.when(station == name, build_borough_structs(boroughs))
        for name, boroughs in rules.WEATHER_COVERAGE.items()
    )
    return F.inline(F.coalesce(*cases))
