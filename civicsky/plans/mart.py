"""The dashboard's fact table: complaints per day, borough and type, joined with daily weather.

The measures are additive, so rows can be rolled up to any coarser grain and updated incrementally
with deltas. Throughout the library, a DataFrame of grain columns plus `MEASURES` is called *totals*;
one that also has the weather columns is a *mart*, regardless of its grain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky.functions.buckets import precip_category, temp_category
from civicsky.functions.reuse import built_once
from civicsky.functions.stats import total
from civicsky.functions.times import MILLIS_PER_HOUR
from civicsky.operators.frames import union_by_name
from civicsky.operators.versions import recency
from civicsky.plans import complaints, weather

VIEW_NAME = "mart_complaints_weather"

BOROUGH_DAY = ("complaint_date", "borough")
GRAIN = (*BOROUGH_DAY, "complaint_type")
MEASURES = ("complaint_count", "resolved_count", "resolution_millis")
CATEGORIES = ("temp_category", "precip_category")


def build(
    raw_complaints: DataFrame, raw_weather: DataFrame, grain: Sequence[str] = GRAIN
) -> DataFrame:
    """Build the mart from the raw complaint and weather tables."""
    return build_from_totals(
        totals(complaints.get_current_versions(raw_complaints), grain),
        weather.stage(raw_weather),
    )


def build_from_totals(totals_df: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Build mart rows in the stored schema from pre-aggregated totals."""
    return with_weather(totals_df.select("*", mean_resolution_hours()), daily_weather)


def totals(
    versions: DataFrame, grain: Sequence[str] = GRAIN, sign: str | None = None
) -> DataFrame:
    """Aggregate complaint versions into measures, grouped by the staged columns in `grain`.

    `sign` optionally names a column that is 1 for rows to add and -1 for rows to retract.
    """
    return complaints.aggregate_by_staged_columns(
        versions, grain, *_measure_columns(sign)
    )


def aggregate_staged(staged: DataFrame) -> DataFrame:
    """Compute `totals` for complaints that are already staged."""
    return staged.groupBy(*GRAIN).agg(*_measure_columns(None))


def roll_up(totals_df: DataFrame, *grain: str) -> DataFrame:
    """Roll up totals to a coarser grain."""
    return totals_df.groupBy(*grain).agg(
        *(total(name).alias(name) for name in MEASURES)
    )


def count_complaints_by(totals_df: DataFrame, *grain: Column | str) -> DataFrame:
    """Roll up only the complaint count to a coarser grain, aliased as `complaints` for reports."""
    return totals_df.groupBy(*grain).agg(total("complaint_count").alias("complaints"))


def mean_resolution_hours() -> Column:
    """Return the mean hours per resolved complaint for a row of totals, or null if none were resolved."""
    return (
        F.try_divide("resolution_millis", "resolved_count") / MILLIS_PER_HOUR
    ).alias("avg_resolution_hrs")


def with_weather(
    df: DataFrame, daily_weather: DataFrame, strict_buckets: bool = False
) -> DataFrame:
    """Left join daily weather on borough and date, and add the weather buckets.

    Callers aggregate first, so even a high-volume borough-day contributes only one row per group to
    the join. Spark broadcasts the weather once runtime statistics show that it is small.
    """
    weather_df = daily_weather.withColumnRenamed("obs_date", "complaint_date")
    return df.join(weather_df, list(BOROUGH_DAY), "left").select(
        "*", *_category_columns(strict_buckets)
    )


def served(mart: DataFrame) -> DataFrame:
    """Select the serving columns, omitting the two measures needed only for roll-ups."""
    return mart.select(
        *GRAIN, "complaint_count", "avg_resolution_hrs", *weather.METRICS, *CATEGORIES
    )


def roll_up_mart(mart: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Roll up the mart to `grain`, which must include borough and date so the weather columns still apply."""
    if set(grain) == set(GRAIN):
        return mart
    return roll_up(mart, *grain, *weather.METRICS, *CATEGORIES).select(
        "*", mean_resolution_hours()
    )


def select_mart_inputs(raw: DataFrame) -> DataFrame:
    """Return the raw rows with a non-null key, keeping only the columns the mart depends on."""
    fields = ("created_date", "closed_date", "borough", "complaint_type")
    return complaints.filter_non_null_keys(raw).select(
        "unique_key", "ingest_id", "ingested_at", *fields
    )


def staleness(
    stored: DataFrame, staged: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Return one row with both staged row counts and the number of recomputed groups that differ from `stored`."""

    def aggregate_side(side: str) -> Column:
        # Aggregate each field separately, because max over a whole struct forces a sort-based aggregation.
        metrics = F.struct(
            *(F.max(f"{side}.{name}").alias(name) for name in weather.METRICS)
        )
        return F.struct(
            F.max(f"{side}.complaint_count").alias("complaint_count"),
            metrics.alias("weather"),
        ).alias(side)

    state = F.struct("complaint_count", *weather.METRICS)
    counts = staged.groupBy(*GRAIN).agg(
        F.count("*").alias("complaint_count"),
        F.count("resolution_hours").alias("resolved"),
    )
    recomputed = with_weather(counts, daily_weather).select(
        *GRAIN, "resolved", state.alias("now")
    )
    comparison = (
        union_by_name(recomputed, stored.select(*GRAIN, state.alias("before")))
        .groupBy(*GRAIN)
        .agg(
            F.max("resolved").alias("resolved"),
            aggregate_side("now"),
            aggregate_side("before"),
        )
    )
    is_new = F.isnull("before.complaint_count")
    is_removed = F.isnull("now.complaint_count")
    return comparison.agg(
        total("now.complaint_count").alias("clean_rows"),
        total("resolved").alias("resolved"),
        daily_weather.agg(F.count("*")).scalar().alias("weather_rows"),
        F.count_if(is_new).alias("new_groups"),
        F.count_if(is_removed).alias("gone_groups"),
        F.count_if(
            F.col("now.complaint_count") != F.col("before.complaint_count")
        ).alias("count_changed"),
        F.count_if(
            ~is_new & ~is_removed & (F.col("now.weather") != F.col("before.weather"))
        ).alias("weather_changed"),
    )


def compute_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the deltas to add to the totals of the `existing` raw rows to account for the `incoming` raw rows.

    An incoming row that becomes its complaint's latest version is added, and the version it
    supersedes is retracted. Every affected group gets a row, even if its net change is zero.
    """

    def get_signed_versions(raw: DataFrame, alias: str, sign: int) -> DataFrame:
        fields = ("created_at", "closed_at", "borough", "complaint_type")
        version = F.struct(
            recency().alias("recency"), F.lit(sign).alias("sign"), *fields
        )
        return complaints.get_latest_versions(raw).select(
            "unique_key", version.alias(alias)
        )

    upserts = (
        get_signed_versions(incoming, "after", 1)
        .join(get_signed_versions(existing, "before", -1), "unique_key", "left")
        .filter(
            F.col("before").isNull()
            | (F.col("after.recency") > F.col("before.recency"))
        )
    )
    change_rows = upserts.select(F.inline(F.array("after", "before"))).filter(
        complaints.in_scope()
    )
    return totals(change_rows, sign="sign")


def apply_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add the output of `compute_deltas` to the `stored` totals, dropping groups left with no complaints."""
    combined = stored.select(*GRAIN, *MEASURES).unionByName(deltas)
    return roll_up(combined, *GRAIN).filter(F.col("complaint_count") > 0)


@built_once
def _measure_columns(sign_column: str | None) -> tuple[Column, ...]:
    sign = F.col(sign_column) if sign_column else F.lit(1)
    millis = complaints.resolution_millis()
    return (
        total(sign).alias("complaint_count"),
        total(F.when(millis.isNotNull(), sign)).alias("resolved_count"),
        # A double sums integers exactly in any order up to 2^53, and does not overflow beyond that.
        total(millis.cast("double") * sign).alias("resolution_millis"),
    )


@built_once
def _category_columns(strict: bool) -> tuple[Column, ...]:
    return (
        temp_category(F.col("temp_max_c"), strict).alias("temp_category"),
        precip_category(F.col("precipitation_mm"), strict).alias("precip_category"),
    )
