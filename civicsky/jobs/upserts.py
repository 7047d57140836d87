"""Maintain deduplicated tables with the latest version of each complaint and each weather reading.

The first update is a full load from the raw table. Later updates incrementally upsert newly loaded rows,
one batch per load day. The latest version is kept regardless of arrival order, so batches can be applied
in any order, and an update interrupted between batches is safe to rerun.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsky import schemas
from civicsky.operators.versions import newest_per_key, newest_with_totals
from civicsky.plans import complaints, weather
from civicsky.sources.keyed import KeyedTable
from civicsky.sources.store import Table
from civicsky.warehouse import RAW_COMPLAINTS, RAW_WEATHER, Warehouse

CURRENT_COMPLAINTS = "current_complaints"
LATEST_READINGS = "latest_readings"

READING_KEY = ("station_id", "obs_date", "datatype")


def update_current_complaints(warehouse: Warehouse) -> DataFrame:
    """Upsert each complaint's latest raw row along with its first ingest ID, and return the updated table."""

    def select_versions(raw_rows: DataFrame) -> DataFrame:
        first_ingest_id = F.col("ingest_id").alias("first_ingest_id")
        return complaints.filter_non_null_keys(raw_rows).select(
            *schemas.RAW_COMPLAINTS.fieldNames(), first_ingest_id
        )

    deduplicate = partial(newest_with_totals, first_ingest_id=F.min("first_ingest_id"))
    target = KeyedTable(
        warehouse.table(CURRENT_COMPLAINTS), ["unique_key"], deduplicate
    )
    return _upsert_new_loads(target, warehouse.table(RAW_COMPLAINTS), select_versions)


def with_merge_action(current_complaints: DataFrame, start_ingest_id: int) -> DataFrame:
    """Add an `action` column: whether ingests from `start_ingest_id` onward inserted, updated or kept each row."""
    is_new = F.col("first_ingest_id") >= start_ingest_id
    has_changed = F.col("ingest_id") >= start_ingest_id
    action = F.when(is_new, "inserted").when(has_changed, "updated").otherwise("kept")
    return current_complaints.withColumn("action", action)


def update_latest_readings(warehouse: Warehouse) -> DataFrame:
    """Upsert each reading's latest revision, even if it lowers the value, and return the updated table."""

    def select_versions(raw_rows: DataFrame) -> DataFrame:
        return weather.filter_complete_readings(raw_rows).select(
            *READING_KEY, "value", "ingested_at", "ingest_id"
        )

    target = KeyedTable(warehouse.table(LATEST_READINGS), READING_KEY, newest_per_key)
    return _upsert_new_loads(target, warehouse.table(RAW_WEATHER), select_versions)


def _upsert_new_loads(
    target: KeyedTable,
    raw_table: Table,
    select_versions: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    merged_version = target.table.notes.get("raw_version")
    checkpoint = {"raw_version": raw_table.version}
    if merged_version is None:
        target.merge(select_versions(raw_table.read()), checkpoint)
    elif merged_version < raw_table.version:
        _, new_parts = raw_table.split_at(merged_version)
        target.merge_by_day(
            select_versions(raw_table.read(new_parts)), "ingested_at", checkpoint
        )
        target.compact_if_due()
    return target.read()
