"""Imputation strategies for complaints with no weather match in the mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.functions.stats import most_frequent, percent, total, sum_if
from civicsky.plans import weather
from civicsky.plans.mart import BOROUGH_DAY, count_complaints_by
from civicsky.scratch import materialize


def infer_unknown_borough(staged: DataFrame) -> DataFrame:
    """Infer each unknown borough as the most frequent known borough among complaints in the same ZIP code."""
    zip_lookup = _build_zip_borough_lookup(
        staged.withColumn("complaint_count", F.lit(1))
    )
    inferred = staged.filter(_is_unknown_borough()).join(zip_lookup, "zip_code", "left")
    return inferred.select(
        "unique_key",
        "zip_code",
        "inferred_borough",
        F.zeroifnull("support").alias("support"),
        "confidence",
    )


def compute_join_rate_after_repairs(
    totals: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Compute the monthly weather join rate before and after inferring boroughs and interpolating daily highs.

    The grain of `totals` must include date, borough and ZIP code. A complaint that needs both repairs
    is counted under `by_interpolation`.
    """
    zip_counts = materialize(count_complaints_by(totals, *BOROUGH_DAY, "zip_code"))
    zip_lookup = _build_zip_borough_lookup(
        zip_counts.withColumnRenamed("complaints", "complaint_count")
    )
    grouped = zip_counts.join(zip_lookup, "zip_code", "left").groupBy(
        "complaint_date",
        F.when(_is_unknown_borough(), F.col("inferred_borough"))
        .otherwise(F.col("borough"))
        .alias("borough"),
        _is_unknown_borough().alias("inferred"),
    )
    daily_highs = weather.interpolate_highs(daily_weather).withColumnRenamed(
        "obs_date", "complaint_date"
    )
    daily_counts = grouped.agg(total("complaints").alias("complaints")).join(
        daily_highs, list(BOROUGH_DAY), "left"
    )

    is_inferred = F.col("inferred")
    is_interpolated = F.col("filled")
    total_complaints = F.col("complaints")
    monthly_counts = daily_counts.groupBy(
        F.trunc("complaint_date", "month").alias("month_start")
    ).agg(
        total("complaints").alias("complaints"),
        sum_if(~is_interpolated & ~is_inferred, "complaints").alias("matched"),
        sum_if(~is_interpolated & is_inferred, "complaints").alias(
            "by_inferred_borough"
        ),
        sum_if(is_interpolated, "complaints").alias("by_interpolation"),
        sum_if(is_interpolated.isNull(), "complaints").alias("still_unmatched"),
    )
    return monthly_counts.withColumns(
        {
            "pct_before": percent(F.col("matched"), total_complaints),
            "pct_after": percent(
                total_complaints - F.col("still_unmatched"), total_complaints
            ),
        }
    )


def _is_unknown_borough() -> Column:
    return F.col("borough") == rules.UNKNOWN_BOROUGH


def _build_zip_borough_lookup(totals: DataFrame) -> DataFrame:
    """Build a broadcast lookup of each ZIP code's most frequent borough. Five-digit codes cap it at 100,000 rows."""
    borough_counts = count_complaints_by(
        totals.filter(~_is_unknown_borough() & F.col("zip_code").isNotNull()),
        "zip_code",
        "borough",
    )
    zip_lookup = borough_counts.groupBy("zip_code").agg(
        most_frequent("borough", "complaints").alias("inferred_borough"),
        F.max("complaints").alias("support"),
        (F.max("complaints") / F.sum("complaints")).alias("confidence"),
    )
    return F.broadcast(zip_lookup)
