"""Complaint volume aggregations by date, location and type.

Every function takes totals (see `plans.mart`) at its documented grain or a finer one, such as the
materialized mart. Unpartitioned windows only run over the six boroughs or over calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.functions.stats import most_frequent, total, sum_if, sum_over_group
from civicsky.functions.times import is_weekend
from civicsky.operators.days import DAYS_PER_WEEK, window_by_day, forward_fill_days
from civicsky.operators.groups import with_rank, with_share
from civicsky.plans.mart import GRAIN, count_complaints_by


def executive_summary(totals: DataFrame) -> DataFrame:
    """Return a single row of summary metrics, given totals by day."""
    return count_complaints_by(totals, "complaint_date").agg(
        total("complaints").alias("total_complaints"),
        F.min("complaint_date").alias("first_date"),
        F.max("complaint_date").alias("last_date"),
        F.count("*").alias("active_days"),
        F.avg("complaints").alias("daily_average"),
        most_frequent("complaint_date", "complaints").alias("busiest_date"),
        F.max("complaints").alias("busiest_count"),
    )


def borough_breakdown(totals: DataFrame) -> DataFrame:
    """Compute each borough's complaint share and rank, given totals by borough."""
    return count_complaints_by(totals, "borough").withColumns(
        {
            "share": F.col("complaints") / sum_over_group("complaints"),
            "borough_rank": F.rank().over(Window.orderBy(F.desc("complaints"))),
        }
    )


def daily_trend(totals: DataFrame) -> DataFrame:
    """Compute daily counts and a running total with missing dates zero-filled, given totals by day."""
    daily_counts = _fill_missing_dates(totals).withColumn(
        "complaints", F.zeroifnull("complaints")
    )
    return daily_counts.withColumn(
        "running_total", F.sum("complaints").over(window_by_day("complaint_date"))
    )


def compute_rolling_7d_mean(totals: DataFrame) -> DataFrame:
    """Compute the trailing 7-day mean for each calendar day, averaging only over days with complaints."""
    window_7d = window_by_day("complaint_date").rangeBetween(1 - DAYS_PER_WEEK, 0)
    return _fill_missing_dates(totals).select(
        "complaint_date",
        F.count("complaints").over(window_7d).cast("int").alias("days_with_data"),
        F.avg("complaints").over(window_7d).alias("avg_7d"),
    )


def compute_rolling_7d_mean_by_series(totals: DataFrame) -> DataFrame:
    """Compute the trailing 7-day mean per borough and type over days with complaints, given totals at mart grain."""
    window_7d = window_by_day(
        "complaint_date", "borough", "complaint_type"
    ).rangeBetween(1 - DAYS_PER_WEEK, 0)
    daily_counts = totals.select(*GRAIN, F.col("complaint_count").alias("complaints"))
    return daily_counts.withColumn("avg_7d", F.avg("complaints").over(window_7d))


def by_weekday(totals: DataFrame) -> DataFrame:
    """Aggregate complaints by borough and day of week, given totals by day and borough."""
    weekday_counts = (
        count_complaints_by(totals, "complaint_date", "borough")
        .groupBy("borough", *_weekday_columns())
        .agg(
            total("complaints").alias("complaints"),
            F.count("*").alias("active_days"),
            F.avg("complaints").alias("daily_average"),
        )
    )
    borough_max = F.max("complaints").over(Window.partitionBy("borough"))
    return weekday_counts.withColumn("busiest", F.col("complaints") == borough_max)


def type_borough_matrix(totals: DataFrame) -> DataFrame:
    """Pivot totals by borough and type into one row per type and one column per known borough."""
    borough_columns = (
        sum_if(F.col("borough") == name, "complaint_count").alias(
            name.lower().replace(" ", "_")
        )
        for name in rules.BOROUGH_CODES
    )
    known_borough_totals = totals.filter(F.col("borough") != rules.UNKNOWN_BOROUGH)
    return known_borough_totals.groupBy("complaint_type").agg(
        *borough_columns, total("complaint_count").alias("total")
    )


def get_top_type_per_borough(totals: DataFrame) -> DataFrame:
    """Return each borough's most frequent type and its share, given totals by borough and type."""
    return (
        count_complaints_by(totals, "borough", "complaint_type")
        .groupBy("borough")
        .agg(
            most_frequent("complaint_type", "complaints").alias("complaint_type"),
            F.max("complaints").alias("complaints"),
            (F.max("complaints") / F.sum("complaints")).alias("share"),
        )
    )


def get_top_types_per_zip(totals: DataFrame, limit: int = 3) -> DataFrame:
    """Return each ZIP code's top `limit` types and their shares, given totals by ZIP code and type."""
    counts = count_complaints_by(
        totals.filter(F.col("zip_code").isNotNull()), "zip_code", "complaint_type"
    )
    rank_window = Window.partitionBy("zip_code").orderBy(
        F.desc("complaints"), F.asc_nulls_last("complaint_type")
    )
    ranked = with_share(counts, "complaints", within="zip_code").select(
        "zip_code",
        F.row_number().over(rank_window).alias("type_rank"),
        "complaint_type",
        "complaints",
        "share",
    )
    return ranked.filter(F.col("type_rank") <= limit)


def compute_monthly_type_trend(totals: DataFrame) -> DataFrame:
    """Compute each type's monthly count, month-over-month growth and rank, given totals by day and type."""
    monthly = count_complaints_by(
        totals,
        F.trunc("complaint_date", "month").alias("month_start"),
        "complaint_type",
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    previous_month_window = (
        Window.partitionBy("complaint_type").orderBy(month_index).rangeBetween(-1, -1)
    )
    previous_count = F.zeroifnull(F.sum("complaints").over(previous_month_window))
    return with_rank(
        monthly, "complaints", within="month_start", name="type_rank"
    ).select(
        *monthly.columns,
        previous_count.alias("previous_complaints"),
        (F.try_divide("complaints", previous_count) - 1).alias("growth"),
        "type_rank",
    )


def build_date_dimension(totals: DataFrame) -> DataFrame:
    """Build the date dimension for the dashboard's time axes, spanning the first to the last complaint date."""
    day = F.col("complaint_date")
    return _fill_missing_dates(totals).select(
        day.alias("calendar_date"),
        F.trunc(day, "week").alias("week_start"),
        F.trunc(day, "month").alias("month_start"),
        *_weekday_columns(),
        is_weekend(day).alias("is_weekend"),
        F.col("complaints").isNotNull().alias("has_complaints"),
    )


def _weekday_columns() -> tuple[Column, Column]:
    name = F.date_format("complaint_date", "EEEE")
    number = F.weekday("complaint_date") + 1
    return name.alias("weekday"), number.alias("weekday_no")


def _fill_missing_dates(totals: DataFrame) -> DataFrame:
    """Return one row per date from the first to the last complaint, with null `complaints` on missing dates."""
    return forward_fill_days(
        count_complaints_by(totals, "complaint_date"), "complaint_date"
    ).select(
        F.col("calendar_day").alias("complaint_date"),
        F.when(
            F.col("calendar_day") == F.col("complaint_date"), F.col("complaints")
        ).alias("complaints"),
    )
