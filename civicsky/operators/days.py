"""Calendar operations on time series with at most one row per day.

The size of each series is bounded by the number of days, regardless of complaint volume, so
partitioning a window by series is safe at any scale.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7


def window_by_day(date_col: str, *partition_cols: str) -> WindowSpec:
    """Return a date-ordered window per series. Its `rangeBetween` bounds are in calendar days, not rows."""
    return Window.partitionBy(*partition_cols).orderBy(F.unix_date(date_col))


def forward_fill_days(df: DataFrame, date_col: str, *partition_cols: str) -> DataFrame:
    """Forward-fill date gaps in each series, storing the date each output row represents in `calendar_day`."""
    end_date = F.coalesce(
        F.date_sub(F.lead(date_col).over(window_by_day(date_col, *partition_cols)), 1),
        date_col,
    )
    ranges_df = df.withColumn("_until", end_date)
    return ranges_df.withColumn(
        "calendar_day", F.explode(F.sequence(date_col, "_until"))
    ).drop("_until")


def streak_id(date_col: str, *partition_cols: str) -> Column:
    """Return an ID for each run of consecutive days within a series (gaps and islands)."""
    return F.unix_date(date_col) - F.row_number().over(
        window_by_day(date_col, *partition_cols)
    )
