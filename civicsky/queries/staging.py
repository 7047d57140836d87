"""Queries that build the staging layer and the mart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civicsky.plans import mart, nearest, views, weather
from civicsky.queries.inputs import Inputs
from civicsky.warehouse import RAW_COMPLAINTS, RAW_WEATHER, Warehouse


def stage_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's latest version, cleaned and typed, and register the live view `stg_complaints`."""
    inputs = Inputs(spark, data_dir)
    _register_view(inputs, RAW_COMPLAINTS, views.offer_staged_complaints)
    return inputs.staged()


def stage_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weather row per borough and day, and register the live view `stg_weather_daily`."""
    inputs = Inputs(spark, data_dir)
    _register_view(inputs, RAW_WEATHER, views.offer_staged_weather)
    return inputs.daily_weather()


def stage_weather_station_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily borough weather using the mean of its stations' latest revisions instead of the maximum."""
    return weather.stage_station_mean(Inputs(spark, data_dir).read("raw_weather"))


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's daily high, filling station outages by linear interpolation."""
    return weather.interpolate_highs(Inputs(spark, data_dir).daily_weather())


def nearest_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each complaint to weather from the nearest station reporting that day, falling back to borough weather."""
    inputs = Inputs(spark, data_dir)
    tables = map(inputs.read, ("raw_weather", "stations", "station_sites"))
    return nearest.with_nearest_weather(inputs.staged(nearest.STAGED_COLUMNS), *tables)


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store complaints per day, borough and type with their weather; also `mart_complaints_weather`."""
    mart_df = mart.served(Inputs(spark, data_dir).stored_mart())
    views.register_view(mart_df, mart.VIEW_NAME, data_dir)
    return mart_df


def _register_view(
    inputs: Inputs, table: str, register_file_view: Callable[[SparkSession, str], None]
) -> None:
    if path := inputs.plain_path(table):
        register_file_view(inputs.spark, path)
    else:
        Warehouse(inputs.spark, inputs.folder).register_views(table)
