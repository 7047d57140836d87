"""Load landed feed responses into the raw tables.

Each load parses every body once and materializes the result in shared storage. It then writes each
response's validation outcome to the feed's landing log and appends the records from valid responses
in a single commit, so no page or response is ever partially loaded.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.jobs.steps import run_concurrently
from civicsky.operators.ordering import with_exclusive_prefix_sum
from civicsky.operators.skew import broadcast_if_small
from civicsky.scratch import ScratchScope, materialize
from civicsky.sources import complaint_feed, outcomes, weather_feed
from civicsky.sources.store import TableMetadata, Table, WriteResult
from civicsky.warehouse import RAW_COMPLAINTS, RAW_WEATHER, Warehouse

logger = logging.getLogger(__name__)

PAGE_LOG = "page_log"
RESPONSE_LOG = "response_log"


@dataclass(frozen=True)
class ParsedFeed:
    """Parsed responses from one feed. Only `audit` remains valid after the current `ScratchScope` exits."""

    parsed: DataFrame
    audit: WriteResult
    offsets: DataFrame  # per response, the total entry count of all preceding responses

    @property
    def rejected(self) -> DataFrame:
        return self.audit.rows.filter(outcomes.is_rejected())


@dataclass(frozen=True)
class LoadReport:
    """The rows appended and responses rejected by a load."""

    rows: DataFrame
    rows_appended: int
    first_id: int  # rows from earlier loads have lower ingest IDs
    last_id: int  # rows from later loads will have higher ingest IDs
    rejected: DataFrame
    rejected_count: int


def load_complaints(
    warehouse: Warehouse,
    pages_df: DataFrame,
    lookback_days: int = rules.BACKFILL_LOOKBACK,
    notes: TableMetadata = None,
) -> LoadReport:
    """Append complaints from all valid pages, committing the `notes` metadata atomically with the rows."""
    with ScratchScope():
        feed = land_pages(warehouse, pages_df)
        records = complaint_feed.records(feed.parsed, lookback_days)
        return append_records(warehouse.table(RAW_COMPLAINTS), records, feed, notes)


def load_weather(
    warehouse: Warehouse,
    responses_df: DataFrame,
    stations: DataFrame,
    lookback_days: int = rules.BACKFILL_LOOKBACK,
    notes: TableMetadata = None,
) -> LoadReport:
    """Append readings from all valid responses. A failed station does not block the others."""
    with ScratchScope():
        feed = land_responses(warehouse, responses_df, stations)
        records = weather_feed.records(feed.parsed, lookback_days)
        return append_records(warehouse.table(RAW_WEATHER), records, feed, notes)


def land_pages(warehouse: Warehouse, pages_df: DataFrame) -> ParsedFeed:
    return _store_and_audit(
        warehouse.table(PAGE_LOG), complaint_feed.parse(pages_df), "page_id"
    )


def land_responses(
    warehouse: Warehouse, responses_df: DataFrame, stations: DataFrame
) -> ParsedFeed:
    parsed_df = weather_feed.parse(weather_feed.with_stations(responses_df, stations))
    return _store_and_audit(warehouse.table(RESPONSE_LOG), parsed_df, "response_id")


def append_records(
    table: Table, records: DataFrame, feed: ParsedFeed, notes: TableMetadata = None
) -> LoadReport:
    """Append a feed's records, assigning increasing ingest IDs by request and position within the response."""
    first_id = _next_ingest_id(table)
    numbered_df = records.join(feed.offsets, feed.offsets.columns[:-1]).withColumn(
        "ingest_id", F.col("sum_before") + F.col("position") + first_id
    )
    write_result = table.append(
        numbered_df, notes, last_id=F.coalesce(F.max("ingest_id"), F.lit(first_id - 1))
    )
    logger.info("appended %d rows to %s", write_result.count, table.path)
    last_id = write_result.figures["last_id"]
    rejected_count = feed.audit.figures["rejected"]
    return LoadReport(
        write_result.rows,
        write_result.count,
        first_id,
        last_id,
        feed.rejected,
        rejected_count,
    )


def _store_and_audit(
    landing_log: Table, parsed_df: DataFrame, request_id: str
) -> ParsedFeed:
    """Materialize parsed responses, append their outcomes to the landing log and warn if any are rejected."""
    parsed_df = materialize(parsed_df)
    audit_df = outcomes.get_audit_rows(parsed_df)
    order_cols = [request_id, "attempt_id"]
    entry_counts_df = audit_df.select(
        F.col("request_id").alias(request_id), "attempt_id", "entries"
    )
    audit_result, offsets_df = run_concurrently(
        parsed_df.sparkSession,
        lambda: landing_log.append(
            audit_df, rejected=F.count_if(outcomes.is_rejected())
        ),
        lambda: with_exclusive_prefix_sum(
            entry_counts_df, "entries", *order_cols
        ).select(*order_cols, "sum_before"),
    )
    if rejected_count := audit_result.figures["rejected"]:
        logger.warning(
            "%d of %d landed answers are unusable; see %s",
            rejected_count,
            audit_result.count,
            landing_log.path,
        )
    return ParsedFeed(
        parsed_df, audit_result, broadcast_if_small(offsets_df, audit_result.count)
    )


def _next_ingest_id(table: Table) -> int:
    # Ingest IDs increase monotonically across loads, so the last part contains the maximum.
    return (
        table.read(table.parts[-1:]).agg(F.zeroifnull(F.max("ingest_id"))).first()[0]
        + 1
        if table.parts
        else 1
    )
