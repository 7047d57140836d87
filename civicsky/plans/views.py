"""Register the staging layer as temporary views.

A view created from a DataFrame keeps its initial file listing, whereas Spark re-resolves a SQL view on every
query. Plain directories can receive new files at any time, so both staging steps are defined in SQL for them.
"""

from pyspark.sql import DataFrame, SparkSession

from civicsky import rules, schemas
from civicsky.functions import geo, text, times
from civicsky.plans import complaints, weather


def register_view(df: DataFrame, name: str, source: str) -> None:
    """Register `df` as the temporary view `name` and record its source table in the session config."""
    df.createOrReplaceTempView(name)
    df.sparkSession.conf.set(_source_config_key(name), source)


def get_view_source(spark: SparkSession, name: str) -> str | None:
    return spark.conf.get(_source_config_key(name), None)


def offer_staged_complaints(spark: SparkSession, path: str) -> None:
    """Create a SQL view equivalent to `complaints.stage` that lists the raw Parquet files in `path` at query time."""

    def parse_timestamp_sql(field: str) -> str:
        return f"if({field} RLIKE r'{times.TIMESTAMP_PATTERN}', try_cast({field} AS timestamp_ntz), NULL)"

    def valid_coordinate_sql(field: str, low, high) -> str:
        truncated = (
            f"regexp_replace({field}, r'{geo.SURPLUS_PLACES}', '{geo.KEPT_PLACES}')"
        )
        in_range = f"try_cast({truncated} AS {geo.DEGREES_DECIMAL_TYPE}) BETWEEN {low} AND {high}"
        return f"{field} RLIKE r'{geo.DECIMAL_PATTERN}' AND {in_range}"

    alias_map = ", ".join(
        f"'{alias}', '{name}'" for alias, name in text.BOROUGH_ALIASES.items()
    )
    spaced_type = (
        f"regexp_replace(trim(complaint_type), r'{text.SEPARATOR_PATTERN}', '$1 ')"
    )
    resolution_ms = "bigint(cast(closed_at - created_at AS decimal(15, 3)) * 1000)"
    _create_sql_view(
        spark,
        complaints.VIEW_NAME,
        path,
        f"""
        SELECT
            unique_key, created_at, closed_at,
            date(created_at) AS complaint_date,
            coalesce(try_element_at(map({alias_map}), upper(trim(borough))), '{rules.UNKNOWN_BOROUGH}') AS borough,
            regexp_replace(initcap({spaced_type}), r'{text.SEPARATOR_PATTERN} ', '$1') AS complaint_type,
            if(incident_zip RLIKE r'{text.ZIP_CODE_PATTERN}', incident_zip, NULL) AS zip_code,
            if(has_point, try_cast(latitude AS double), NULL) AS lat,
            if(has_point, try_cast(longitude AS double), NULL) AS lon,
            if(closed_at > created_at, {resolution_ms}, NULL) / {times.MILLIS_PER_HOUR} AS resolution_hours
        FROM (
            SELECT
                *,
                {parse_timestamp_sql("created_date")} AS created_at,
                {parse_timestamp_sql("closed_date")} AS closed_at,
                {valid_coordinate_sql("latitude", *rules.LATITUDE_RANGE)}
                    AND {valid_coordinate_sql("longitude", *rules.LONGITUDE_RANGE)} AS has_point,
                row_number() OVER (
                    PARTITION BY unique_key ORDER BY ingested_at DESC NULLS FIRST, ingest_id DESC
                ) AS recency
            FROM raw
            WHERE unique_key IS NOT NULL
        )
        WHERE recency = 1 AND created_at >= TIMESTAMP_NTZ '{rules.SCOPE_START}'
        """,
    )


def offer_staged_weather(spark: SparkSession, path: str) -> None:
    """Create a SQL view equivalent to `weather.stage` that lists the raw Parquet files in `path` at query time."""
    max_aggs = (
        f"max(if(datatype = '{code}', value, NULL)) AS {name}"
        for code, name in rules.WEATHER_METRICS.items()
    )
    coverage = (
        f"'{station}', array({_to_sql_list(boroughs)})"
        for station, boroughs in rules.WEATHER_COVERAGE.items()
    )
    _create_sql_view(
        spark,
        weather.VIEW_NAME,
        path,
        f"""
        SELECT explode(map({", ".join(coverage)})[station_name]) AS borough, obs_date, {", ".join(weather.METRICS)}
        FROM (
            SELECT
                station_name,
                if(date RLIKE r'{times.DATE_PATTERN}', try_cast(date AS date), NULL) AS obs_date,
                {", ".join(max_aggs)},
                cast((temp_max_c + temp_min_c) / 2 AS {schemas.READING_TYPE.simpleString()}) AS temp_avg_c
            FROM raw
            WHERE station_name IN ({_to_sql_list(rules.WEATHER_COVERAGE)})
            GROUP BY station_name, date
        )
        WHERE obs_date IS NOT NULL
        """,
    )


def _create_sql_view(spark: SparkSession, name: str, path: str, query: str) -> None:
    parquet_source = f"parquet.`{path.replace('`', '``')}`"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS WITH raw AS (SELECT * FROM {parquet_source}) {query}"
    )
    spark.conf.set(_source_config_key(name), path)


def _to_sql_list(names) -> str:
    return ", ".join(f"'{name}'" for name in names)


def _source_config_key(name: str) -> str:
    return f"civicsky.view.{name}"
