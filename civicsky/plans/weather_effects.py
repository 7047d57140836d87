"""Weather effects on complaint volume and type mix.

Functions that do not use complaint types also accept a mart at borough-day grain.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.functions.stats import (
    correlation,
    correlation_from_sums,
    to_exact_decimal,
    total,
    sum_if,
    sum_over_group,
)
from civicsky.operators.days import window_by_day, streak_id
from civicsky.plans.mart import BOROUGH_DAY, CATEGORIES, GRAIN, count_complaints_by

CORRELATED_METRICS = ("temp_max_c", "precipitation_mm", "snowfall_mm", "wind_speed_ms")

# Precipitation above which a day is rainy, and the maximum lag at which its effect is measured.
RAINY_DAY_MM = 5
RAIN_LAG_DAYS = 3

# A spell is at least MIN_SPELL_DAYS consecutive days with highs >= HEAT_FROM_C (heat) or < COLD_BELOW_C (cold).
MIN_SPELL_DAYS = 3
HEAT_FROM_C = 32
COLD_BELOW_C = 5

# A spike has at least MIN_SPIKE_COUNT complaints and exceeds SPIKE_FACTOR times the mean of the preceding days.
MIN_SPIKE_COUNT = 3
SPIKE_FACTOR = 3
SPIKE_HISTORY_DAYS = 28


def borough_days(mart: DataFrame) -> DataFrame:
    """Return the complaint count and weather for each borough-day with complaints."""
    weather_cols = ("temp_max_c", "temp_avg_c", "precipitation_mm", *CATEGORIES)
    return count_complaints_by(mart, *BOROUGH_DAY, *weather_cols).select(
        *BOROUGH_DAY, "complaints", *weather_cols
    )


def volume_by_temperature(mart: DataFrame) -> DataFrame:
    """Compute total complaints and the borough-day mean for each temperature bucket."""
    return _aggregate_volume_by_bucket(mart, "temp_category", "temp_max_c")


def volume_by_precipitation(mart: DataFrame) -> DataFrame:
    """Compute total complaints and the borough-day mean for each precipitation bucket."""
    return _aggregate_volume_by_bucket(mart, "precip_category", "precipitation_mm")


def compute_volume_correlation(mart: DataFrame) -> DataFrame:
    """Correlate each borough's daily complaint count with maximum temperature and with precipitation."""
    volume = to_exact_decimal(F.col("complaints"))
    return (
        borough_days(mart)
        .groupBy("borough")
        .agg(
            F.count("temp_max_c").alias("temp_days"),
            correlation(F.col("temp_max_c"), volume).alias("temp_corr"),
            F.count("precipitation_mm").alias("precip_days"),
            correlation(F.col("precipitation_mm"), volume).alias("precip_corr"),
        )
    )


def compute_type_mix_by_temperature(mart: DataFrame) -> DataFrame:
    """Compute each type's share of a temperature bucket and its `lift` over the type's overall share."""
    counts = count_complaints_by(mart, "complaint_type", "temp_category")
    # Window partitions are small: a type has at most one row for each of the five buckets.
    overall_share = sum_over_group("complaints", "complaint_type") / F.col("everything")
    bucket_totals = counts.groupBy("temp_category").agg(
        total("complaints").alias("in_bucket")
    )
    bucket_totals = bucket_totals.withColumn("everything", sum_over_group("in_bucket"))
    share = F.col("complaints") / F.col("in_bucket")
    return counts.join(F.broadcast(bucket_totals), "temp_category").select(
        *counts.columns, share.alias("share"), (share / overall_share).alias("lift")
    )


def compute_complaint_index(mart: DataFrame) -> DataFrame:
    """Compute the dashboard index per temperature bucket: total complaints divided by the mean count per mart row.

    This reduces to the number of mart rows; use `compute_adjusted_index` to compare days.
    """
    bucket_stats = mart.groupBy("temp_category").agg(
        total("complaint_count").alias("total_complaints"),
        F.avg("complaint_count").alias("mean_group_count"),
    )
    return bucket_stats.withColumn(
        "weather_index", F.try_divide("total_complaints", "mean_group_count")
    )


def compute_adjusted_index(mart: DataFrame) -> DataFrame:
    """Normalize each borough-day's complaint count by the borough-day mean of its temperature bucket."""
    bucket_mean = F.avg("complaints").over(Window.partitionBy("temp_category"))
    daily = borough_days(mart).select(
        *BOROUGH_DAY, "temp_category", "complaints", bucket_mean.alias("category_mean")
    )
    return daily.withColumn(
        "adjusted_index", F.col("complaints") / F.col("category_mean")
    )


def compute_type_correlation(mart: DataFrame) -> DataFrame:
    """Correlate daily complaint volume with each weather metric, per borough and type.

    Days without a given type have volume 0 and contribute nothing to the sums involving volume.
    Weather sums are therefore computed once per borough, which avoids a cross join of days and types.
    """
    readings = mart.filter(F.col("borough") != rules.UNKNOWN_BOROUGH).unpivot(
        [*BOROUGH_DAY, "complaint_type", "complaint_count"],
        list(CORRELATED_METRICS),
        "metric",
        "x",
    )
    x = F.col("x")
    y = F.when(F.col("x").isNotNull(), to_exact_decimal(F.col("complaint_count")))
    weather_sums = (
        readings.select(*BOROUGH_DAY, "metric", "x")
        .distinct()
        .groupBy("borough", "metric")
        .agg(
            F.count(x).alias("day_count"),
            F.sum(x).alias("sum_x"),
            F.sum(x * x).alias("sum_xx"),
        )
    )
    volume_sums = (
        readings.filter(F.col("complaint_type").isNotNull())
        .groupBy("borough", "complaint_type", "metric")
        .agg(
            F.sum(y).alias("sum_y"),
            F.sum(y * y).alias("sum_yy"),
            F.sum(x * y).alias("sum_xy"),
        )
    )
    sums = map(F.col, ("day_count", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy"))
    # Safe to broadcast: at most 20 rows (five boroughs by four metrics).
    return volume_sums.join(F.broadcast(weather_sums), ["borough", "metric"]).select(
        "borough",
        "complaint_type",
        "metric",
        "day_count",
        correlation_from_sums(*sums).alias("correlation"),
    )


def compute_lagged_rain_effect(
    totals: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Compare each borough's daily complaint count with precipitation at lags of 0 to `RAIN_LAG_DAYS` days."""
    lagged_pairs = (
        count_complaints_by(
            totals.filter(F.col("borough") != rules.UNKNOWN_BOROUGH), *BOROUGH_DAY
        )
        .withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(RAIN_LAG_DAYS))))
        .withColumn("obs_date", F.date_sub("complaint_date", "lag_days"))
        .join(daily_weather, ["borough", "obs_date"], "left")
    )
    precipitation = F.col("precipitation_mm")
    volume = F.col("complaints")
    return lagged_pairs.groupBy("borough", "lag_days").agg(
        F.count(precipitation).alias("pairs"),
        F.avg(F.when(precipitation > RAINY_DAY_MM, volume)).alias("avg_after_rain"),
        F.avg(F.when(precipitation <= 0, volume)).alias("avg_after_dry"),
        correlation(precipitation, to_exact_decimal(volume)).alias("correlation"),
    )


def find_temperature_spells(totals: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Find each borough's heat waves and cold spells and count the complaints filed during them."""
    max_temp = F.col("temp_max_c")
    spell_kind = F.when(max_temp >= HEAT_FROM_C, "heat").when(
        max_temp < COLD_BELOW_C, "cold"
    )
    extreme_days = (
        daily_weather.select(
            "borough",
            F.col("obs_date").alias("complaint_date"),
            max_temp,
            spell_kind.alias("kind"),
        )
        .filter(
            F.col("kind").isNotNull()
            & (F.col("complaint_date") >= F.lit(rules.SCOPE_START))
        )
        .withColumn("streak", streak_id("complaint_date", "borough", "kind"))
        .join(count_complaints_by(totals, *BOROUGH_DAY), list(BOROUGH_DAY), "left")
    )
    spells = extreme_days.groupBy("borough", "kind", "streak").agg(
        F.min("complaint_date").alias("start_date"),
        F.max("complaint_date").alias("end_date"),
        F.count("*").cast("int").alias("spell_days"),
        F.when(F.col("kind") == "heat", F.max(max_temp))
        .otherwise(F.min(max_temp))
        .alias("peak_temp_c"),
        total("complaints").alias("complaints"),
    )
    return (
        spells.filter(F.col("spell_days") >= MIN_SPELL_DAYS)
        .select(
            "borough",
            "start_date",
            "end_date",
            "kind",
            "spell_days",
            "peak_temp_c",
            "complaints",
        )
        .withColumn("daily_average", F.col("complaints") / F.col("spell_days"))
    )


def find_spike_days(mart: DataFrame) -> DataFrame:
    """Return mart rows that spike above the trailing mean for their borough and type, treating missing days as 0."""
    history_window = window_by_day(
        "complaint_date", "borough", "complaint_type"
    ).rangeBetween(-SPIKE_HISTORY_DAYS, -1)
    count = F.col("complaint_count")
    history_total = F.col("history")
    has_full_history = (
        F.datediff("complaint_date", F.lit(rules.SCOPE_START)) >= SPIKE_HISTORY_DAYS
    )
    spikes = mart.withColumn(
        "history", F.zeroifnull(F.sum(count).over(history_window))
    ).filter(
        has_full_history
        & (count >= MIN_SPIKE_COUNT)
        & (count * SPIKE_HISTORY_DAYS > history_total * SPIKE_FACTOR)
    )
    baseline = (history_total / SPIKE_HISTORY_DAYS).alias("baseline")
    return spikes.select(
        *GRAIN, count, baseline, "temp_max_c", "precipitation_mm", "snowfall_mm"
    )


def _aggregate_volume_by_bucket(
    mart: DataFrame, category_col: str, metric_col: str
) -> DataFrame:
    return (
        borough_days(mart)
        .groupBy(category_col)
        .agg(
            total("complaints").alias("complaints"),
            F.count("*").alias("borough_days"),
            F.avg("complaints").alias("per_borough_day"),
            sum_if(F.col(metric_col).isNull(), "complaints").alias("without_reading"),
        )
    )
