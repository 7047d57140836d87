"""The dashboard's borough, temperature and precipitation slicers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky.functions.stats import total, sum_if
from civicsky.operators.days import DAYS_PER_WEEK, window_by_day, forward_fill_days
from civicsky.operators.frames import union_by_name
from civicsky.plans.mart import CATEGORIES, MEASURES, mean_resolution_hours, roll_up
from civicsky.scratch import materialize

SLICERS = ("borough", *CATEGORIES)
UNSET = "All"


def apply_slicers(
    mart: DataFrame,
    borough: str | None = None,
    temp_category: str | None = None,
    precip_category: str | None = None,
) -> DataFrame:
    """Filter the mart by the selected slicer values. A value of None or 'All' applies no filter."""
    for slicer, value in zip(SLICERS, (borough, temp_category, precip_category)):
        if value not in (None, UNSET):
            mart = mart.filter(F.col(slicer) == value)
    return mart


def compute_type_totals(
    mart: DataFrame, *slicer_values: str | None, **filters: str | None
) -> DataFrame:
    """Count complaints by type for a slicer selection, passed as in `apply_slicers`."""
    mart = apply_slicers(mart, *slicer_values, **filters)
    type_totals = mart.groupBy("complaint_type").agg(
        total("complaint_count").alias("complaints"),
        F.count_distinct("complaint_date").alias("active_days"),
    )
    return type_totals.withColumn(
        "share", F.col("complaints") / mart.agg(total("complaint_count")).scalar()
    )


def build_slicer_cube(mart: DataFrame) -> DataFrame:
    """Compute totals for every slicer combination that matches at least one complaint.

    A cube with two distinct counts expands each input row 24 times, so the mart is pre-aggregated to one row
    per combination and day plus one per combination and type. Measures are summed from the daily rows only.
    """
    by_day = [*SLICERS, "complaint_date"]
    by_type = [*SLICERS, "complaint_type"]
    pre_aggregated = mart.groupingSets(
        [by_day, by_type], *by_day, "complaint_type"
    ).agg(*(total(name).alias(name) for name in MEASURES))
    cube = pre_aggregated.cube(*SLICERS).agg(
        F.count_distinct("complaint_type").alias("complaint_types"),
        F.count_distinct("complaint_date").alias("active_days"),
        *(
            sum_if(F.col("complaint_date").isNotNull(), name).alias(name)
            for name in MEASURES
        ),
    )
    return cube.select(
        *(F.coalesce(slicer, F.lit(UNSET)).alias(slicer) for slicer in SLICERS),
        F.col("complaint_count").alias("complaints"),
        "complaint_types",
        "active_days",
        mean_resolution_hours(),
    )


def build_chart_data(mart: DataFrame, **filters: str | None) -> DataFrame:
    """Build labelled points for the trend, weekday and resolution charts, for `filters` or else every slicer combination.

    The mart is scanned once and rolled up to borough-days, so the date range bounds the size of all later steps.
    """
    borough_days = materialize(
        roll_up(apply_slicers(mart, **filters), "complaint_date", *SLICERS)
    )
    borough_days = borough_days.withColumn("place", F.col("borough"))
    for slicer in SLICERS:
        slicer_values = (
            [F.lit(filters.get(slicer) or UNSET)]
            if filters
            else [F.col(slicer), F.lit(UNSET)]
        )
        borough_days = borough_days.withColumn(
            slicer, F.explode(F.array(*slicer_values))
        )

    def aggregate_by_label(visual: str, label: Column) -> DataFrame:
        daily_totals = roll_up(
            borough_days.withColumn("label", label), *SLICERS, "label", "complaint_date"
        )
        return daily_totals.groupBy(
            *SLICERS, F.lit(visual).alias("visual"), "label"
        ).agg(
            *(total(name).alias(name) for name in MEASURES),
            F.avg("complaint_count").alias("daily_average"),
        )

    points = union_by_name(
        _compute_rolling_trend(roll_up(borough_days, *SLICERS, "complaint_date")),
        aggregate_by_label("weekday", F.date_format("complaint_date", "EEEE")),
        aggregate_by_label("resolution", F.col("place")),
    )
    count_cols = F.col("complaint_count").alias("complaints"), F.col(
        "resolved_count"
    ).alias("resolved")
    return points.select(
        *SLICERS,
        "visual",
        "label",
        *count_cols,
        mean_resolution_hours(),
        "daily_average",
    )


def _compute_rolling_trend(daily_totals: DataFrame) -> DataFrame:
    """Fill date gaps per slicer combination and add a 7-day rolling average that ignores days without complaints."""
    has_complaints = F.col("calendar_day") == F.col("complaint_date")
    rolling_window = window_by_day("calendar_day", *SLICERS).rangeBetween(
        1 - DAYS_PER_WEEK, 0
    )
    return forward_fill_days(daily_totals, "complaint_date", *SLICERS).select(
        *SLICERS,
        F.lit("trend").alias("visual"),
        F.col("calendar_day").cast("string").alias("label"),
        F.avg(F.when(has_complaints, F.col("complaint_count")))
        .over(rolling_window)
        .alias("daily_average"),
        *(
            F.when(has_complaints, F.col(name)).otherwise(0).alias(name)
            for name in MEASURES
        ),
    )
