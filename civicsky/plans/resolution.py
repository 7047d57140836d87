"""Resolution time and backlog metrics. All means weight each complaint equally."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsky.functions.stats import sum_over_group
from civicsky.operators.days import window_by_day
from civicsky.operators.percentiles import exact_percentiles
from civicsky.plans.mart import mean_resolution_hours, roll_up
from civicsky.scratch import materialize

PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def by_borough(totals: DataFrame) -> DataFrame:
    """Compute the mean resolution time per borough. The grain of `totals` must include borough."""
    return roll_up(totals, "borough").select(
        "borough",
        F.col("complaint_count").alias("complaints"),
        _resolved_count(),
        mean_resolution_hours(),
    )


def slowest_types(totals: DataFrame, limit: int = 10) -> DataFrame:
    """Rank the types with the longest mean resolution time. The grain of `totals` must include complaint type."""
    type_stats = roll_up(totals, "complaint_type").select(
        "complaint_type", _resolved_count(), mean_resolution_hours()
    )
    sort_order = (F.desc("avg_resolution_hrs"), F.asc_nulls_last("complaint_type"))
    slowest = type_stats.filter(F.col("resolved") > 0).orderBy(*sort_order).limit(limit)
    return slowest.withColumn(
        "type_rank", F.row_number().over(Window.orderBy(*sort_order))
    )


def compare_by_weather(mart: DataFrame) -> DataFrame:
    """Compare each type's mean resolution time per precipitation bucket with its mean over all days with a reading."""
    resolved_with_precip = mart.filter(
        F.col("precipitation_mm").isNotNull() & (F.col("resolved_count") > 0)
    )
    baseline_millis = sum_over_group(
        "resolution_millis", "complaint_type"
    ) / sum_over_group("resolved_count", "complaint_type")
    return roll_up(resolved_with_precip, "complaint_type", "precip_category").select(
        "complaint_type",
        "precip_category",
        _resolved_count(),
        mean_resolution_hours(),
        (F.col("resolution_millis") / F.col("resolved_count") / baseline_millis).alias(
            "slowdown"
        ),
    )


def compute_percentiles_by_type(staged: DataFrame) -> DataFrame:
    """Compute the exact median, tail percentiles and maximum of resolution time per complaint type."""
    resolved = staged.filter(F.col("resolution_hours").isNotNull())
    quantiles = {**PERCENTILES, "max_hours": 1}
    percentiles = exact_percentiles(
        resolved, "complaint_type", "resolution_hours", quantiles
    )
    return percentiles.withColumnRenamed("size", "resolved")


def summarize_closures_by_lookback(staged: DataFrame) -> DataFrame:
    """For each lookback window, report the closures a daily morning run would capture and their mean resolution time.

    The lookback filters on creation date, so a complaint that closes after leaving the window is never
    refetched. A short lookback therefore biases resolution times downward.
    """
    required_lookback = F.datediff(F.to_date("closed_at"), F.to_date("created_at")) + 1
    histogram = (
        staged.filter(F.col("resolution_hours").isNotNull())
        .groupBy(required_lookback.alias("lookback_days"))
        .agg(F.count("*").alias("closings"), F.sum("resolution_hours").alias("hours"))
    )
    # The unpartitioned window is safe: one row per lookback length, so the date range bounds its size.
    cumulative_closures, cumulative_hours = (
        F.sum(name).over(Window.orderBy("lookback_days"))
        for name in ("closings", "hours")
    )
    return histogram.select(
        "lookback_days",
        cumulative_closures.alias("closings_seen"),
        (cumulative_closures / sum_over_group("closings")).alias("share_seen"),
        (cumulative_hours / cumulative_closures).alias("avg_resolution_hrs"),
    )


def compute_open_backlog(staged: DataFrame) -> DataFrame:
    """Count complaints opened, closed and still open at end of day, per borough and calendar date.

    Complaints closed at or before their creation time are data errors and are excluded.
    """

    def build_event(timestamp_col: str, is_opening: bool) -> Column:
        return F.struct(
            F.to_date(timestamp_col).alias("backlog_date"),
            F.lit(is_opening).alias("opens"),
        )

    daily_counts = materialize(
        staged.filter(F.coalesce(F.col("closed_at") > F.col("created_at"), F.lit(True)))
        .select(
            "borough",
            F.inline(
                F.array(
                    build_event("created_at", True), build_event("closed_at", False)
                )
            ),
        )
        .groupBy("borough", "backlog_date")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    date_range = daily_counts.filter(F.col("opened") > 0).agg(
        F.sequence(F.min("backlog_date"), F.max("backlog_date"))
    )
    boroughs = (
        daily_counts.select("borough")
        .distinct()
        .withColumn("period", date_range.scalar())
    )
    return (
        boroughs.select("borough", F.explode("period").alias("backlog_date"))
        .join(daily_counts, ["borough", "backlog_date"], "left")
        .fillna(0)
        .withColumn(
            "backlog",
            F.sum(F.col("opened") - F.col("closed")).over(
                window_by_day("backlog_date", "borough")
            ),
        )
    )


def _resolved_count() -> Column:
    return F.col("resolved_count").alias("resolved")
