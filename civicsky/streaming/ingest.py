"""Streaming ingestion of landed API responses into the raw tables.

Each micro-batch goes through the regular batch load, so streamed rows get the usual IDs, flags and
landing log entries, and are picked up by staging and the mart.
"""

from pyspark.sql import DataFrame

from civicsky import rules
from civicsky.jobs import load
from civicsky.operators.skew import spread
from civicsky.streaming.sink import (
    process_available_batches,
    is_new_batch,
    build_batch_metadata,
)
from civicsky.warehouse import RAW_COMPLAINTS, RAW_WEATHER, Warehouse


def ingest_complaints(
    warehouse: Warehouse, pages: DataFrame, lookback_days: int = rules.BACKFILL_LOOKBACK
) -> None:
    """Append complaints from a stream of pages exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(warehouse.table(RAW_COMPLAINTS), batch_id):
            load.load_complaints(
                warehouse,
                spread(batch_df, "page_id"),
                lookback_days,
                build_batch_metadata(batch_id),
            )

    process_available_batches(pages, warehouse.table(RAW_COMPLAINTS), process_batch)


def ingest_weather(
    warehouse: Warehouse,
    responses: DataFrame,
    stations: DataFrame,
    lookback_days: int = rules.BACKFILL_LOOKBACK,
) -> None:
    """Append readings from a stream of responses exactly once. `stations` is a static DataFrame."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(warehouse.table(RAW_WEATHER), batch_id):
            batch_df = spread(batch_df, "response_id")
            load.load_weather(
                warehouse,
                batch_df,
                stations,
                lookback_days,
                build_batch_metadata(batch_id),
            )

    process_available_batches(responses, warehouse.table(RAW_WEATHER), process_batch)
