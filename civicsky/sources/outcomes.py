"""Outcome classification for feed requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HTTP_OK = 200

MISNAMED = "misnamed"
NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
UNLISTED_STATION = "unlisted_station"
MALFORMED = "malformed"
EMPTY = "empty"
OK = "ok"

AUDIT_COLUMNS = (
    "source",
    "request_id",
    "attempt_id",
    "fetched_at",
    "http_status",
    "file",
    "outcome",
    "entries",
    "records",
)


def is_rejected() -> Column:
    """Return a predicate matching the responses from `classify_responses` that cannot be loaded."""
    return ~F.col("outcome").isin(OK, EMPTY)


def classify_responses(
    df: DataFrame,
    source: str,
    request_id_col: str,
    items: Column,
    in_scope: Column | bool = True,
) -> DataFrame:
    """Replace each landed response's body with its parsed `items` and the `AUDIT_COLUMNS`.

    `items` is the array parsed from the body, with nulls for non-object elements; it is itself null if the body
    is malformed. `entries` counts all elements and `records` counts the objects. `in_scope` indicates whether
    the requested resource, such as a station, is configured for loading.
    """
    status = F.col("http_status")
    in_scope = F.lit(in_scope)
    record_count = F.array_size(F.array_compact("items"))
    outcome = (
        F.when(F.col(request_id_col).isNull(), MISNAMED)
        .when(status.isNull(), NO_ANSWER)
        .when(status != HTTP_OK, HTTP_ERROR)
        .when(~in_scope, UNLISTED_STATION)
        .when(F.col("items").isNull(), MALFORMED)
        .when(record_count == 0, EMPTY)
        .otherwise(OK)
    )
    audit_cols = {
        "source": F.lit(source),
        "request_id": F.col(request_id_col),
        "file": F.col("file") if "file" in df.columns else F.lit(None).cast("string"),
        "outcome": outcome,
        "entries": F.zeroifnull(F.array_size("items")),
        "records": F.zeroifnull(record_count),
    }
    return (
        df.withColumn("items", F.when((status == HTTP_OK) & in_scope, items))
        .withColumns(audit_cols)
        .drop("body")
    )


def explode_items(classified_df: DataFrame) -> DataFrame:
    """Explode `items` into `position` and `record` columns, keeping one row for each response with no items."""
    return classified_df.select(
        "*", F.posexplode_outer("items").alias("position", "record")
    ).drop("items")


def get_audit_rows(exploded_df: DataFrame) -> DataFrame:
    """Return one row per response, with only the audit columns."""
    return exploded_df.filter(F.zeroifnull("position") == 0).select(*AUDIT_COLUMNS)
