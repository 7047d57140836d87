"""Quarantine and key sketch tables for inspecting raw complaints without a full scan."""

from pyspark.sql import DataFrame

from civicsky.plans import estimates, profiling
from civicsky.warehouse import RAW_COMPLAINTS, Warehouse

QUARANTINE = "quarantine"
KEY_SKETCHES = "key_sketches"


def quarantine_rejected(warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine table with the raw rows currently rejected by staging, and read it back."""
    rejected_df = profiling.get_rejected_rows(warehouse.table(RAW_COMPLAINTS).read())
    return warehouse.table(QUARANTINE).replace(rejected_df).rows


def update_key_sketches(warehouse: Warehouse) -> DataFrame:
    """Incrementally merge new loads into the key sketches (one per load date) and return all sketches."""
    raw_table = warehouse.table(RAW_COMPLAINTS)
    sketch_table = warehouse.table(KEY_SKETCHES)
    _, new_parts = raw_table.split_at(sketch_table.notes.get("raw_version", 0))
    sketches_df = estimates.build_daily_key_sketches(raw_table.read(new_parts))
    if sketch_table.exists:
        sketches_df = estimates.merge_key_sketches(
            sketch_table.read().unionByName(sketches_df)
        )
    return sketch_table.replace(sketches_df, {"raw_version": raw_table.version}).rows
