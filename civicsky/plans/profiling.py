"""Profile raw complaints: the rows that staging rejects and the values it standardizes or discards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.functions.stats import most_frequent, total, sum_if
from civicsky.functions.text import standard_borough, standard_type
from civicsky.operators.groups import with_share
from civicsky.operators.skew import find_hot_keys
from civicsky.operators.versions import latest_value, latest_first_window
from civicsky.plans import complaints

NO_KEY = "no_key"
SUPERSEDED = "superseded"
BAD_DATE = "bad_date"
OUT_OF_SCOPE = "out_of_scope"


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that staging drops, with all raw columns, a `reason` and the `superseded_by` ingest id."""
    is_superseded = F.col("ingest_id") != F.col("newest_id")
    reason = (
        F.when(F.col("unique_key").isNull(), NO_KEY)
        .when(is_superseded, SUPERSEDED)
        .otherwise(_date_rejection_reason())
    )
    classified = complaints.parsed(_with_latest_id(raw)).select(
        *raw.columns,
        reason.alias("reason"),
        F.when(is_superseded, F.col("newest_id")).alias("superseded_by"),
    )
    return classified.filter(F.col("reason").isNotNull())


def build_staging_funnel(raw: DataFrame) -> DataFrame:
    """Count raw rows per load date, split into clean rows and the four rejection reasons.

    The superseded count is derived by subtraction, which avoids joining each row to its latest version.
    """

    def count_by_outcome(df: DataFrame, layer: str, outcome: Column) -> DataFrame:
        load_date = F.to_date("ingested_at").alias("load_date")
        return df.groupBy(
            load_date, F.lit(layer).alias("layer"), outcome.alias("fate")
        ).count()

    outcomes = (NO_KEY, BAD_DATE, OUT_OF_SCOPE, "clean_rows")
    raw_counts = count_by_outcome(
        raw, "delivered", F.when(F.col("unique_key").isNull(), NO_KEY)
    )
    latest_counts = count_by_outcome(
        complaints.get_latest_versions(raw),
        "newest",
        _date_rejection_reason().otherwise("clean_rows"),
    )
    daily_counts = (
        raw_counts.unionByName(latest_counts)
        .groupBy("load_date")
        .agg(
            sum_if(F.col("layer") == "delivered", "count").alias("raw_rows"),
            *(
                sum_if(F.col("fate") == outcome, "count").alias(outcome)
                for outcome in outcomes
            ),
        )
    )
    superseded = (F.col("raw_rows") - sum(map(F.col, outcomes))).alias(SUPERSEDED)
    return daily_counts.select(
        "load_date",
        "raw_rows",
        NO_KEY,
        superseded,
        BAD_DATE,
        OUT_OF_SCOPE,
        "clean_rows",
    )


def profile_field_validity_by_agency(raw: DataFrame) -> DataFrame:
    """Count staged complaints with missing or invalid fields per agency."""
    has_zip = F.col("incident_zip").isNotNull()
    has_coordinates = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    violations = {
        "unknown_borough": complaints.clean("borough") == rules.UNKNOWN_BOROUGH,
        "missing_zip": ~has_zip,
        "bad_zip": has_zip & complaints.clean("zip_code").isNull(),
        "missing_point": ~has_coordinates,
        "bad_point": has_coordinates & ~F.col("has_point"),
        "bad_closed_date": F.col("closed_date").isNotNull()
        & F.col("closed_at").isNull(),
        "closed_before_created": F.col("closed_at") < F.col("created_at"),
        "closed_when_created": F.col("closed_at") == F.col("created_at"),
    }
    return (
        complaints.with_point_validity(complaints.get_current_versions(raw))
        .groupBy("agency")
        .agg(
            F.count("*").alias("complaints"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )


def profile_borough_spellings(raw: DataFrame) -> DataFrame:
    """Return each raw borough spelling with its standardized name and its share of that borough's rows."""
    spellings = raw.groupBy(F.col("borough").alias("raw_borough")).agg(
        F.count("*").alias("raw_rows")
    )
    mapped = spellings.select(
        "raw_borough",
        standard_borough(F.col("raw_borough")).alias("borough"),
        "raw_rows",
    )
    return with_share(mapped, "raw_rows", within="borough")


def profile_type_spellings(raw: DataFrame) -> DataFrame:
    """Count the raw spellings of each standardized complaint type and report the most frequent one."""
    spellings = (
        raw.select(F.col("complaint_type").alias("spelling"))
        .dropna()
        .groupBy("spelling")
        .count()
    )
    return spellings.groupBy(
        standard_type(F.col("spelling")).alias("complaint_type")
    ).agg(
        total("count").alias("raw_rows"),
        F.count("*").alias("spellings"),
        most_frequent("spelling", "count").alias("top_spelling"),
        F.max("count").alias("top_spelling_rows"),
    )


def count_status_inconsistencies(raw: DataFrame) -> DataFrame:
    """Count staged complaints per agency whose status conflicts with `closed_at` or an earlier version.

    Resolution times and backlogs rely on `closed_at` alone; these counts show how reliable it is.
    """
    has_closed_status = F.lower(F.nullif(F.trim("status"), F.lit(""))) == "closed"
    versions = complaints.parsed(complaints.filter_non_null_keys(raw)).withColumn(
        "says_closed", has_closed_status
    )
    latest = versions.groupBy("unique_key").agg(
        latest_value(
            F.struct("agency", "created_at", "closed_at", "says_closed")
        ).alias("latest"),
        F.bool_or("says_closed").alias("was_closed"),
    )
    is_closed = F.col("says_closed")
    has_closed_at = F.col("closed_at").isNotNull()
    return (
        latest.select("latest.*", "was_closed")
        .filter(complaints.in_scope())
        .groupBy("agency")
        .agg(
            F.count("*").alias("complaints"),
            F.count_if(is_closed.isNull()).alias("no_status"),
            F.count_if(is_closed & ~has_closed_at).alias("closed_without_time"),
            F.count_if(~is_closed & has_closed_at).alias("open_with_time"),
            F.count_if(~is_closed & F.col("was_closed")).alias("reopened"),
        )
    )


def _date_rejection_reason() -> Column:
    return F.when(F.col("created_at").isNull(), BAD_DATE).when(
        ~complaints.in_scope(), OUT_OF_SCOPE
    )


def _with_latest_id(raw: DataFrame) -> DataFrame:
    """Add each key's latest ingest id. The few hot keys use a broadcast join to avoid shuffling their rows."""
    hot_keys = find_hot_keys(complaints.filter_non_null_keys(raw), "unique_key")
    is_hot_key = F.col("unique_key").isin(hot_keys).eqNullSafe(True)
    # Each row with a null key gets its own window partition.
    window = latest_first_window(
        "unique_key", F.when(F.col("unique_key").isNull(), F.col("ingest_id"))
    )
    result = raw.filter(~is_hot_key).withColumn(
        "newest_id", F.first("ingest_id").over(window)
    )
    if hot_keys:
        latest_ids = (
            raw.filter(is_hot_key)
            .groupBy("unique_key")
            .agg(latest_value("ingest_id").alias("newest_id"))
        )
        result = result.unionByName(
            raw.filter(is_hot_key).join(F.broadcast(latest_ids), "unique_key")
        )
    return result
