"""Parse landed pages of the complaint feed. Each body should be a JSON array of complaint objects."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky import rules, schemas
from civicsky.functions.documents import (
    unmark_numbers,
    mark_numbers,
    parse_json_document,
)
from civicsky.functions.reuse import built_once
from civicsky.functions.text import strip_whitespace
from civicsky.functions.times import parse_timestamp
from civicsky.sources import outcomes

SOURCE = "complaints"

# To allow for clock skew, only filing times further in the future than this are flagged.
FUTURE_TOLERANCE = timedelta(days=1)

_RECORD_SCHEMA = schemas.COMPLAINT_RECORD.simpleString()

Marking = Callable[[Column], Column] | None


def audit(pages_df: DataFrame) -> DataFrame:
    """Classify each page's outcome without parsing record fields; see `outcomes.classify_responses`."""
    return outcomes.classify_responses(
        pages_df, SOURCE, "page_id", _parse_object_array("struct<>", None)
    ).drop("items")


def parse(
    pages_df: DataFrame, schema: str = _RECORD_SCHEMA, marking: Marking = mark_numbers
) -> DataFrame:
    """Return each page's outcome and its records, parsed with `schema`; see `outcomes.explode_items`."""
    return outcomes.explode_items(
        outcomes.classify_responses(
            pages_df, SOURCE, "page_id", _parse_object_array(schema, marking)
        )
    )


def records(
    parsed_df: DataFrame, lookback_days: int = rules.BACKFILL_LOOKBACK
) -> DataFrame:
    """Extract raw rows from parsed pages, sanitised and flagged but not otherwise cleaned.

    Complaints filed at or before midnight `lookback_days` before the fetch are filtered out. Those
    without a parseable date are kept, since their age is unknown.
    """
    sanitised_df = parsed_df.filter(F.col("position").isNotNull()).select(
        "attempt_id",
        "page_id",
        "position",
        F.col("fetched_at").alias("ingested_at"),
        *map(field, schemas.COMPLAINT_FIELDS),
    )
    raw_created_date = F.col("created_date")
    fetched_at = F.col("ingested_at")
    filed_at = parse_timestamp(raw_created_date)
    cutoff = F.date_sub(F.to_date(fetched_at), lookback_days).cast("timestamp_ntz")
    quality_flag = F.when(
        filed_at > fetched_at + F.lit(FUTURE_TOLERANCE), rules.FUTURE_DATE
    ).when(filed_at.isNull() & (raw_created_date != ""), rules.UNPARSEABLE_DATE)
    return sanitised_df.filter(F.coalesce(filed_at > cutoff, F.lit(True))).withColumn(
        "quality_flag", quality_flag
    )


@built_once
def field(name: str) -> Column:
    """Extract a field from a parsed `record`, trimming it and truncating it if it has a length limit."""
    text = strip_whitespace(unmark_numbers(F.col(f"record.{name}")))
    return (
        F.substring(text, 1, rules.MAX_FIELD_LENGTH)
        if name in rules.LENGTH_LIMITED_FIELDS
        else text
    ).alias(name)


@built_once
def _parse_object_array(schema: str, marking: Marking) -> Column:
    """Parse the body as an array of `schema`, or return null unless it is a JSON array containing only objects."""
    body = F.col("body")
    parsed = parse_json_document(marking(body) if marking else body, f"array<{schema}>")
    return F.get(F.filter(F.array(parsed), lambda items: ~F.exists(items, F.isnull)), 0)
