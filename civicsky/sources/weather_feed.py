"""Parse landed weather API responses. Each body should be a JSON object with a `results` array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky import rules, schemas
from civicsky.functions.documents import (
    STRING_MARK,
    unmark_numbers,
    mark_numbers,
    mark_strings,
    number_text,
    parse_json_document,
)
from civicsky.functions.reuse import built_once
from civicsky.functions.times import parse_day
from civicsky.operators.skew import broadcast_if_small
from civicsky.sources import outcomes

SOURCE = "weather"

_RESULT_SCHEMA = "struct<date:string, datatype:string, value:string, attributes:string>"


def with_stations(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Strip the `station_id` prefix and add the borough as `station_name` (null for unknown stations)."""
    boroughs = broadcast_if_small(
        stations.select("station_id", F.col("borough").alias("station_name"))
    )
    unprefixed_id = F.regexp_replace("station_id", f"^{rules.STATION_PREFIX}", "")
    return responses.withColumn("station_id", unprefixed_id).join(
        boroughs, "station_id", "left"
    )


def audit(responses: DataFrame) -> DataFrame:
    """Classify the outcome of each response from `with_stations`; see `outcomes.classify_responses`."""
    return _classify(responses, "struct<date:string>").drop("items")


def parse(responses: DataFrame) -> DataFrame:
    """Classify each response from `with_stations` and explode its results; see `outcomes.explode_items`."""
    return outcomes.explode_items(_classify(responses, _RESULT_SCHEMA))


def records(
    parsed_df: DataFrame, lookback_days: int = rules.BACKFILL_LOOKBACK
) -> DataFrame:
    """Extract one raw row per reading from parsed responses.

    Readings dated after the fetch date, or more than `lookback_days` before it, are dropped. Readings
    with an unparseable date are kept.
    """
    date_str = _extract_date_string(F.col("record"))
    fetch_date = F.to_date("fetched_at")
    in_lookback = F.datediff(fetch_date, date_str.try_cast("date")).between(
        0, lookback_days
    )
    value_str = number_text(F.col("record.value"))
    # Treat tiny values as zero, because a decimal cast would expand every digit of a number like 1e-999999999.
    value = (
        F.when(F.abs(value_str.try_cast("double")) < 0.01, "0")
        .otherwise(value_str)
        .try_cast(schemas.READING_TYPE)
    )
    return parsed_df.filter(
        F.col("record").isNotNull() & (in_lookback | parse_day(date_str).isNull())
    ).select(
        "attempt_id",
        "response_id",
        "position",
        F.col("fetched_at").alias("ingested_at"),
        "station_id",
        "station_name",
        date_str.alias("date"),
        unmark_numbers(F.col("record.datatype")).alias("datatype"),
        value.alias("value"),
        unmark_numbers(F.col("record.attributes")).alias("attributes"),
    )


def with_result_counts(responses: DataFrame) -> DataFrame:
    """Add `announced` and `received` result counts and `last_date` to the valid rows from `with_stations`.

    `announced` is null unless the response metadata contains an integer count.
    """

    def summarize_results(document: Column) -> Column:
        count = number_text(
            F.get_json_object(document["metadata"], "$.resultset.count")
        )
        results = F.array_compact(document["results"])
        return F.struct(
            F.when(count.rlike(r"^-?\d+$"), count.try_cast("long")).alias("announced"),
            F.array_size(results).cast("long").alias("received"),
            F.array_max(
                F.transform(
                    results, lambda result: parse_day(_extract_date_string(result))
                )
            ).alias("last_date"),
        )

    valid_df = responses.filter(
        (F.col("http_status") == outcomes.HTTP_OK) & F.col("station_name").isNotNull()
    )
    return valid_df.select(
        "*",
        F.inline(
            F.transform(
                F.array(_parse_response_body("struct<date:string>")), summarize_results
            )
        ),
    ).drop("body")


def _classify(responses: DataFrame, schema: str) -> DataFrame:
    is_known_station = F.col("station_name").isNotNull()
    return outcomes.classify_responses(
        responses,
        SOURCE,
        "response_id",
        _parse_response_body(schema)["results"],
        is_known_station,
    )


def _extract_date_string(result: Column) -> Column:
    return F.coalesce(
        F.substring(unmark_numbers(result["date"]), 1, len("yyyy-MM-dd")), F.lit("")
    )


@built_once
def _parse_response_body(schema: str) -> Column:
    """Parse the body into a `metadata` string and a `results` array of `schema`; null if it is not a JSON object.

    Non-object results become null. A missing or non-array `results` field becomes an empty array.
    """

    def parse_result(text: Column) -> Column:
        return F.when(
            text.startswith("{"), F.from_json(strip_string_markers(text), schema)
        )

    def strip_string_markers(text: Column) -> Column:
        return F.replace(text, F.lit(STRING_MARK))

    def parse_leniently(body: Column) -> Column:
        metadata_key = f"{STRING_MARK}metadata"
        results_key = f"{STRING_MARK}results"
        document = parse_json_document(body, f"struct<{metadata_key}:string>")
        raw_results = parse_json_document(body, f"struct<{results_key}:array<string>>")[
            results_key
        ]
        results = F.coalesce(F.transform(raw_results, parse_result), F.array())
        return F.when(
            document.isNotNull(),
            F.struct(
                strip_string_markers(document[metadata_key]).alias("metadata"),
                results.alias("results"),
            ),
        )

    body = mark_numbers(F.col("body"))
    strictly_parsed = F.array(
        parse_json_document(body, f"struct<metadata:string, results:array<{schema}>>")
    )
    # Fall back to the slower, lenient parser only for bodies that do not match the expected schema.
    return F.coalesce(
        F.get(
            F.filter(strictly_parsed, lambda document: document["results"].isNotNull()),
            0,
        ),
        F.get(F.transform(F.array(mark_strings(body)), parse_leniently), 0),
    )
