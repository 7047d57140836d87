"""Complaint staging: deduplicate raw deliveries into one clean, typed row per complaint."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.functions.geo import is_city_point
from civicsky.functions.reuse import built_once
from civicsky.functions.text import (
    standard_borough,
    standard_type,
    type_from_key,
    type_key,
    valid_zip,
)
from civicsky.functions.times import (
    MILLIS_PER_HOUR,
    millis_between,
    parse_timestamp,
    timestamp_ntz_literal,
)
from civicsky.operators.versions import merge_latest, newest_per_key

VIEW_NAME = "stg_complaints"


def filter_non_null_keys(raw: DataFrame) -> DataFrame:
    """Drop deliveries with a null `unique_key`. Any string is a valid key, including the empty string."""
    return raw.filter(F.col("unique_key").isNotNull())


def parsed(raw: DataFrame) -> DataFrame:
    """Add `created_at` and `closed_at`, which are null where the raw string is not a valid timestamp."""
    return raw.withColumns(
        {
            "created_at": _parse_timestamp_field("created_date"),
            "closed_at": _parse_timestamp_field("closed_date"),
        }
    )


@built_once
def in_scope(scope_start: date = rules.SCOPE_START) -> Column:
    """Return whether a `parsed` row is in the reporting period, or null if `created_at` is null."""
    return F.col("created_at") >= timestamp_ntz_literal(scope_start)


def get_latest_versions(raw: DataFrame) -> DataFrame:
    """Return each complaint's latest delivery. Timestamps are parsed first to reduce shuffle size."""
    return newest_per_key(parsed(filter_non_null_keys(raw)), ["unique_key"])


def get_current_versions(
    raw: DataFrame, scope_start: date = rules.SCOPE_START
) -> DataFrame:
    """Return each complaint's latest delivery if it is in scope.

    There is no fallback to an older delivery when the latest has an invalid or out-of-scope date.
    """
    return get_latest_versions(raw).filter(in_scope(scope_start))


def with_point_validity(df: DataFrame) -> DataFrame:
    """Add `has_point`, used to set both `lat` and `lon` to null when either coordinate is invalid."""
    return df.withColumn("has_point", _has_valid_point())


@built_once
def resolution_millis() -> Column:
    """Return a `parsed` row's resolution time in milliseconds, or null unless it was closed after filing."""
    created_at = F.col("created_at")
    closed_at = F.col("closed_at")
    return F.when(closed_at > created_at, millis_between(created_at, closed_at))


# Expressions that derive each staged column from a `parsed` row.
_CLEANING_EXPRESSIONS: dict[str, Callable[[], Column]] = {
    "complaint_date": lambda: F.to_date("created_at"),
    "borough": lambda: standard_borough(F.col("borough")),
    "complaint_type": lambda: standard_type(F.col("complaint_type")),
    "zip_code": lambda: valid_zip(F.col("incident_zip")),
    "lat": lambda: F.when(F.col("has_point"), F.col("latitude").try_cast("double")),
    "lon": lambda: F.when(F.col("has_point"), F.col("longitude").try_cast("double")),
    "resolution_hours": lambda: resolution_millis() / MILLIS_PER_HOUR,
}

COLUMNS = ("unique_key", "created_at", "closed_at", *_CLEANING_EXPRESSIONS)


@built_once
def clean(name: str) -> Column:
    """Return the expression for staged column `name` of a `parsed` row; other columns pass through."""
    return (
        _CLEANING_EXPRESSIONS[name]().alias(name)
        if name in _CLEANING_EXPRESSIONS
        else F.col(name)
    )


def stage(
    raw: DataFrame,
    columns: Sequence[str] = COLUMNS,
    scope_start: date = rules.SCOPE_START,
) -> DataFrame:
    """Return one clean row per complaint. `columns` may also include raw fields, such as `descriptor`."""
    return with_point_validity(get_current_versions(raw, scope_start)).select(
        *map(clean, columns)
    )


def clean_versions(raw: DataFrame) -> DataFrame:
    """Clean each complaint's latest delivery. Out-of-scope rows are kept because they supersede older ones."""
    return with_point_validity(get_latest_versions(raw)).select(
        *map(clean, COLUMNS), "ingested_at", "ingest_id"
    )


def merge_versions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two `clean_versions` outputs, keeping the latest version of each complaint."""
    return merge_latest(earlier, later, ["unique_key"])


def stage_versions(versions: DataFrame) -> DataFrame:
    """Build the same rows as `stage` from the output of `clean_versions`."""
    return versions.filter(in_scope()).select(*COLUMNS)


def aggregate_by_staged_columns(
    versions: DataFrame, grain: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate `parsed` rows by staged columns, formatting complaint type names only after aggregation."""
    key_expr, name_expr = _type_key_and_name()
    grouped = versions.groupBy(
        *(key_expr if name == "complaint_type" else clean(name) for name in grain)
    )
    aggregated = grouped.agg(*aggregates)
    return (
        aggregated.withColumn("complaint_type", name_expr)
        if "complaint_type" in grain
        else aggregated
    )


@built_once
def _parse_timestamp_field(field: str) -> Column:
    return parse_timestamp(F.col(field))


@built_once
def _has_valid_point() -> Column:
    return is_city_point(F.col("latitude"), F.col("longitude"))


@built_once
def _type_key_and_name() -> tuple[Column, Column]:
    column = F.col("complaint_type")
    return type_key(column).alias("complaint_type"), type_from_key(column)
