"""Queries that fit and apply each model. Predictive models are evaluated on data from `first_day` onward."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civicsky.models import (
    expected_volume,
    forecast,
    resolution_time,
    tone,
    type_classifier,
    type_regression,
)
from civicsky.plans.mart import BOROUGH_DAY
from civicsky.queries.inputs import Inputs


def expected_volume_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare complaints per borough-day with the volume expected from borough, weekday, temperature and rain."""
    return expected_volume.fit_expected_volume(
        Inputs(spark, data_dir).mart(BOROUGH_DAY)
    )


def type_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate additional daily complaints per degree, per millimetre and on weekends, by borough and type."""
    return type_regression.fit_type_regressions(Inputs(spark, data_dir).stored_mart())


def volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 5, 19)
) -> DataFrame:
    """Return a four-week forecast of daily complaints per borough, alongside the actual counts."""
    inputs = Inputs(spark, data_dir)
    return forecast.forecast_volume(
        inputs.totals(*BOROUGH_DAY), inputs.daily_weather(), first_day
    )


def resolution_time_model(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 4, 1)
) -> DataFrame:
    """Return the predicted and actual resolution time of each recent complaint."""
    inputs = Inputs(spark, data_dir)
    staged_df = inputs.staged(resolution_time.STAGED_COLUMNS)
    return resolution_time.predict_resolution_hours(
        staged_df, inputs.daily_weather(), first_day
    )


def fill_missing_type(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 4, 1)
) -> DataFrame:
    """Predict a type for complaints that lack one, and for recent complaints as validation."""
    return type_classifier.propose_types(
        Inputs(spark, data_dir).staged(type_classifier.STAGED_COLUMNS), first_day
    )


def descriptor_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate descriptor sentiment by borough, temperature and rainfall, individually and in combination."""
    inputs = Inputs(spark, data_dir)
    return tone.aggregate_sentiment_by_slicers(
        inputs.staged(tone.STAGED_COLUMNS), inputs.daily_weather()
    )
