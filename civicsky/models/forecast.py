"""Forecast daily complaint volume per borough from calendar and weather features."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.plans.mart import BOROUGH_DAY, count_complaints_by, with_weather
from civicsky.scratch import materialize

# Volume is assumed to be constant between these daily highs (Celsius) and to change linearly outside them.
MILD_HIGH_TEMP_RANGE = (8, 26)

# Ridge penalty, mainly to avoid overfitting when there is little history.
_SHRINKAGE = 0.05


def forecast_volume(
    totals_df: DataFrame,
    daily_weather: DataFrame,
    first_day: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast `horizon_days` days starting on `first_day`, training only on earlier complaints.

    A borough's `baseline` is its historical mean daily count. A single linear model across all boroughs
    predicts each day's ratio to the baseline; days with missing weather are treated as mild and dry.
    `actual` is the day's count from `totals_df`, which must have day and borough granularity.
    """
    daily_df = materialize(
        _build_date_spine(
            totals_df,
            daily_weather,
            first_day,
            first_day + timedelta(days=horizon_days - 1),
        )
    )
    is_past = F.col("complaint_date") < F.lit(first_day)
    predicted = F.col("baseline") * F.greatest(
        _fit_ratio(daily_df.filter(is_past)), F.lit(0.0)
    )
    return daily_df.filter(~is_past).select(
        "borough",
        F.col("complaint_date").alias("forecast_date"),
        F.round(predicted, 4).alias("predicted"),
        F.col("complaints").alias("actual"),
        "baseline",
    )


def _build_date_spine(
    totals_df: DataFrame, daily_weather: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return every in-scope day through `last_day` for each borough with history, zero-filling missing counts."""
    spine_df = totals_df.sparkSession.range(
        (last_day - rules.SCOPE_START).days + 1, numPartitions=1
    ).select(
        F.date_add(F.lit(rules.SCOPE_START), F.col("id").cast("int")).alias(
            "complaint_date"
        ),
        F.explode(F.lit(list(rules.BOROUGH_CODES))).alias("borough"),
    )
    counts_df = spine_df.join(
        count_complaints_by(totals_df, *BOROUGH_DAY), list(BOROUGH_DAY), "left"
    ).fillna({"complaints": 0})
    past_count = F.when(F.col("complaint_date") < F.lit(first_day), F.col("complaints"))
    baseline_df = counts_df.withColumn(
        "baseline", F.avg(past_count).over(Window.partitionBy("borough"))
    )
    return with_weather(baseline_df.filter(F.col("baseline") > 0), daily_weather)


def _build_features() -> list[Column]:
    max_temp, (mild_min, mild_max) = F.col("temp_max_c"), MILD_HIGH_TEMP_RANGE
    weekday_features = [F.weekday("complaint_date") == day for day in range(7)]
    weather_features = [
        mild_min - max_temp,
        max_temp - mild_max,
        F.col("precipitation_mm"),
        F.col("snowfall_mm"),
    ]
    return [
        F.greatest(value.cast("double"), F.lit(0.0))
        for value in (*weekday_features, *weather_features)
    ]


def _fit_ratio(history_df: DataFrame) -> Column:
    """Fit the ratio of daily complaints to the borough baseline and return the model as a column expression."""
    if history_df.isEmpty():
        return F.lit(1.0)
    features = _build_features()
    train_df = history_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        (F.col("complaints") / F.col("baseline")).alias("label"),
        "baseline",
    )
    # Weight by baseline because ratios are less noisy in high-volume boroughs.
    model = LinearRegression(
        weightCol="baseline", regParam=_SHRINKAGE, solver="normal"
    ).fit(train_df)
    effects = (
        feature * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients)
    )
    return sum(effects, F.lit(model.intercept))
