"""Data quality checks on feed responses before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky import rules, schemas
from civicsky.functions.documents import STRING_MARK, mark_strings
from civicsky.functions.stats import total
from civicsky.operators.frames import union_by_name
from civicsky.scratch import materialize
from civicsky.sources import complaint_feed, weather_feed


def audit_landed_responses(
    pages: DataFrame, responses: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count landed responses and their records by feed, fetch date and outcome."""
    audited = union_by_name(
        complaint_feed.audit(pages),
        weather_feed.audit(weather_feed.with_stations(responses, stations)),
    )
    return audited.groupBy(
        "source", F.to_date("fetched_at").alias("fetch_date"), "outcome"
    ).agg(F.count("*").alias("responses"), total("records").alias("records"))


def count_date_flags(records: DataFrame) -> DataFrame:
    """Count incoming complaints with a future, unparseable or missing filing date per fetch date."""
    return records.groupBy(F.to_date("ingested_at").alias("fetch_date")).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("quality_flag") == rules.FUTURE_DATE).alias("future_dates"),
        F.count_if(F.col("quality_flag") == rules.UNPARSEABLE_DATE).alias(
            "unparseable_dates"
        ),
        F.count_if(F.coalesce("created_date", F.lit("")) == "").alias("missing_dates"),
    )


def find_truncated_responses(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Return valid weather responses with fewer results than their reported count, and the last date covered.

    `source` identifies each response's origin. Request again from `last_date` to fetch the remaining results.
    """
    received = F.col("received")
    result_counts = weather_feed.with_result_counts(
        weather_feed.with_stations(responses, stations)
    )
    return result_counts.filter(F.col("announced") > received).select(
        "source",
        "response_id",
        "fetched_at",
        "station_id",
        F.col("station_name").alias("borough"),
        "announced",
        "received",
        (F.col("announced") - received).alias("missing"),
        (received >= rules.WEATHER_RESULT_CAP).alias("at_cap"),
        "last_date",
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Count how often each observed or expected JSON field is missing, null, a string or another type."""
    records = complaint_feed.parse(pages, "map<string,string>", mark_strings).filter(
        F.col("position").isNotNull()
    )
    fields = records.select(
        F.posexplode_outer(_deduplicate_entries(F.col("record"))).alias(
            "place", "member"
        )
    )
    typed_fields = fields.select(
        F.substr("member.key", F.lit(len(STRING_MARK) + 1)).alias("member_name"),
        F.col("member.value").startswith(STRING_MARK).alias("is_string"),
        # Flag exactly one row per JSON object, including empty objects, so that each is counted once.
        (F.zeroifnull("place") == 0).alias("opens_object"),
    )
    is_string = F.col("is_string")
    type_conditions = {
        "null_values": is_string.isNull(),
        "string_values": is_string,
        "other_values": ~is_string,
    }
    observed_counts = materialize(
        typed_fields.groupBy("member_name").agg(
            F.count_if("opens_object").alias("objects"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in type_conditions.items()
            ),
        )
    )
    expected_fields = pages.sparkSession.tvf.explode(
        F.lit(list(schemas.COMPLAINT_FIELDS))
    ).toDF("member_name")
    field_counts = (
        observed_counts.filter(F.col("member_name").isNotNull())
        .unionByName(expected_fields, allowMissingColumns=True)
        .groupBy("member_name")
        .agg(*(total(name).alias(name) for name in type_conditions))
    )
    return field_counts.select(
        "member_name",
        F.col("member_name").isin(*schemas.COMPLAINT_FIELDS).alias("in_schema"),
        (
            observed_counts.agg(total("objects")).scalar()
            - sum(map(F.col, type_conditions))
        ).alias("missing"),
        *type_conditions,
    )


def _deduplicate_entries(record: Column) -> Column:
    """Return a parsed object's entries, keeping the last value for duplicate keys to match the loader."""
    keys = F.map_keys(record)
    entries = F.map_entries(record)
    deduplicated = F.filter(
        F.reverse(entries),
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == index + 1,
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )
