"""Tables maintained incrementally from streams of raw rows. Each job returns its updated table.

Corrections can arrive months late and must still be applied, so no watermarks are used. State bounded by
the date range is kept in Spark's state store; state that grows with complaint volume is kept in tables.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsky.jobs.refresh import MartRefresh, build_versions_table
from civicsky.operators.versions import newest_with_totals
from civicsky.plans import complaints, health, mart, weather
from civicsky.sources.keyed import KeyedTable
from civicsky.streaming.sink import (
    process_available_batches,
    merge_batch_idempotently,
    write_complete_aggregate,
)
from civicsky.warehouse import Warehouse

LATEST_COMPLAINTS = "latest_complaints"
DAILY_WEATHER = "daily_weather"
HOURLY_HEALTH = "hourly_health"
LIVE_MART = "live_mart"

_COMPLAINT_KEY = ["unique_key"]
_READING_KEY = ["station_name", "date", "datatype"]


def track_latest_complaints(
    warehouse: Warehouse, raw_complaints: DataFrame
) -> DataFrame:
    """Maintain each complaint's latest dates and status, along with its delivery count."""
    merge_fn = partial(newest_with_totals, deliveries=F.sum("deliveries"))
    columns = (
        "unique_key",
        "ingest_id",
        "ingested_at",
        "created_date",
        "closed_date",
        "status",
    )
    stream_df = complaints.filter_non_null_keys(raw_complaints).select(
        *columns, F.lit(1).cast("long").alias("deliveries")
    )
    latest_complaints = KeyedTable(
        warehouse.table(LATEST_COMPLAINTS).create(stream_df.schema),
        _COMPLAINT_KEY,
        merge_fn,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_idempotently(latest_complaints, batch_df, batch_id)
        latest_complaints.compact_if_due()

    process_available_batches(stream_df, latest_complaints.table, process_batch)
    return latest_complaints.read()


def track_daily_weather(warehouse: Warehouse, raw_weather: DataFrame) -> DataFrame:
    """Maintain the staged daily weather. Rows without a valid date are dropped before reaching the state store."""
    valid_df = raw_weather.filter(weather.obs_date().isNotNull())
    return write_complete_aggregate(
        weather.stage(valid_df), warehouse.table(DAILY_WEATHER)
    )


def track_ingest_health(warehouse: Warehouse, raw_complaints: DataFrame) -> DataFrame:
    """Maintain hourly counts of invalid incoming rows."""
    return write_complete_aggregate(
        health.count_hourly_invalid_rows(raw_complaints), warehouse.table(HOURLY_HEALTH)
    )


def track_mart(
    warehouse: Warehouse, raw_complaints: DataFrame, raw_weather: DataFrame
) -> DataFrame:
    """Maintain a mart, retracting superseded complaints and backfilling late-arriving weather.

    Both streams run as one query with one checkpoint. Each batch is upserted into two narrow tables (latest
    complaint versions and maximum readings), and only the affected dates are then replaced in the mart.
    """
    versions = mart.select_mart_inputs(raw_complaints)
    # Keys must not be null, and staging treats an empty name, date or datatype the same as a null one.
    readings = raw_weather.select(*_READING_KEY, "value").fillna("", _READING_KEY)
    latest_versions = build_versions_table(
        warehouse.table(f"{LIVE_MART}_versions").create(versions.schema)
    )
    max_readings = KeyedTable(
        warehouse.table(f"{LIVE_MART}_readings").create(readings.schema),
        _READING_KEY,
        _max_value_per_key,
    )
    refresh = MartRefresh(
        warehouse.table(LIVE_MART), latest_versions, max_readings.table
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_complaint = F.col("unique_key").isNotNull()
        merge_batch_idempotently(
            latest_versions,
            batch_df.filter(is_complaint).select(versions.columns),
            batch_id,
        )
        merge_batch_idempotently(
            max_readings,
            batch_df.filter(~is_complaint).select(readings.columns),
            batch_id,
        )
        refresh.update()
        max_readings.compact_if_due()

    process_available_batches(
        versions.unionByName(readings, allowMissingColumns=True),
        refresh.target,
        process_batch,
    )
    return refresh.update()


def _max_value_per_key(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    return readings.groupBy(*keys).agg(F.max("value").alias("value"))
