"""Predict a new complaint's resolution time from its type, borough and same-day precipitation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky.functions.buckets import precip_category
from civicsky.operators.skew import materialize_lookup, join_lookup
from civicsky.plans.mart import BOROUGH_DAY
from civicsky.scratch import materialize, releases_scratch

STAGED_COLUMNS = ("unique_key", *BOROUGH_DAY, "complaint_type", "resolution_hours")

# Fallback prediction when there are no resolved complaints to train on.
DEFAULT_HOURS = 24.0

# (Grouping keys, prior count) per effect, in fitting order. The prior count shrinks the effect toward zero.
_EFFECTS = {
    "type_effect": (["type_id"], 0.25),
    "local_effect": (["borough", "precip_category"], 20.0),
}


@releases_scratch
def predict_resolution_hours(
    staged: DataFrame, daily_weather: DataFrame, first_day: date
) -> DataFrame:
    """Predict resolution hours for complaints filed on or after `first_day`, training on earlier resolved ones.

    Resolution times span orders of magnitude, so the model is additive on the log scale: an intercept,
    a complaint type effect, and a joint borough and precipitation effect fitted to the residuals.
    Categories unseen in training have zero effect. Training uses means grouped by all three features.
    """
    precip_df = daily_weather.select(
        F.col("obs_date").alias("complaint_date"),
        "borough",
        precip_category(F.col("precipitation_mm"), strict=True).alias(
            "precip_category"
        ),
    )
    features_df = materialize(
        staged.join(materialize_lookup(precip_df), list(BOROUGH_DAY), "left")
        .fillna({"precip_category": "No reading"})
        .withColumn("type_id", F.xxhash64("complaint_type"))
        .drop("complaint_type")
    )
    is_past = F.col("complaint_date") < F.lit(first_day)
    log_hours = F.ln("resolution_hours")
    means_df = materialize(
        features_df.filter(is_past & F.col("resolution_hours").isNotNull())
        .groupBy("type_id", "precip_category", "borough")
        .agg(F.count("*").alias("count"), F.avg(log_hours).alias("log_hours"))
    )

    intercept = means_df.agg(
        F.coalesce(_smoothed_mean(F.col("log_hours"), 0), F.ln(F.lit(DEFAULT_HOURS)))
    ).first()[0]
    scoring_df = features_df.filter(~is_past)
    log_prediction = F.lit(intercept)
    for name, (keys, prior_count) in _EFFECTS.items():
        effect_df = materialize(
            means_df.groupBy(*keys).agg(
                _smoothed_mean(F.col("log_hours") - log_prediction, prior_count).alias(
                    name
                )
            )
        )
        means_df = means_df.join(effect_df, keys, "left")
        scoring_df = join_lookup(scoring_df, effect_df, keys)
        log_prediction += F.zeroifnull(name)
    return scoring_df.select(
        "unique_key",
        F.exp(log_prediction).alias("predicted_hours"),
        F.col("resolution_hours").alias("actual_hours"),
    )


def _smoothed_mean(value: Column, prior_count: float) -> Column:
    return F.try_divide(F.sum(value * F.col("count")), F.sum("count") + prior_count)
