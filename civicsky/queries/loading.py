"""Queries that run the batch jobs end to end on the input directory's raw tables and landed API responses."""

import logging
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsky import rules, schemas
from civicsky.functions.stats import to_int_checked
from civicsky.jobs import load, publish, review, runs, staleness, upserts
from civicsky.jobs.refresh import MartRefresh, build_date_predicate
from civicsky.jobs.steps import run_concurrently
from civicsky.operators.frames import union_by_name
from civicsky.plans import complaints, mart
from civicsky.queries.inputs import Inputs
from civicsky.warehouse import MART, RAW_COMPLAINTS

logger = logging.getLogger(__name__)


def load_complaints(
    spark: SparkSession, data_dir: str, lookback_days: int = rules.BACKFILL_LOOKBACK
) -> DataFrame:
    """Append the landed complaint pages to the raw table and return the new rows with their quality flags."""
    inputs = Inputs(spark, data_dir)
    report = load.load_complaints(inputs.warehouse(), inputs.pages(), lookback_days)
    return report.rows.select(
        "page_id", "position", *schemas.RAW_COMPLAINTS.fieldNames(), "quality_flag"
    )


def load_weather(
    spark: SparkSession, data_dir: str, lookback_days: int = rules.BACKFILL_LOOKBACK
) -> DataFrame:
    """Append the landed station responses to the raw table and return the new rows."""
    inputs = Inputs(spark, data_dir)
    report = load.load_weather(
        inputs.warehouse(), inputs.responses(), inputs.read("stations"), lookback_days
    )
    return report.rows.select(
        "response_id", "position", *schemas.RAW_WEATHER.fieldNames()
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    complaint_lookback: int = rules.DAILY_COMPLAINT_LOOKBACK,
    weather_lookback: int = rules.DAILY_WEATHER_LOOKBACK,
) -> DataFrame:
    """Load every landed attempt, refresh the mart, write the run log and run checks; return one row per attempt."""
    inputs = Inputs(spark, data_dir)
    report = runs.run_attempts(
        inputs.warehouse(), *inputs.landed(), complaint_lookback, weather_lookback
    )
    return report.attempts.withColumns(
        {name: to_int_checked(name) for name in ("rows_complaints", "rows_weather")}
    )


def backfill_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse with 90 days of both feeds and return the initial mart."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.blank_warehouse()
    runs.backfill(warehouse, *inputs.landed())
    return mart.served(warehouse.table(MART).read())


def refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart, load the landed data and return the mart after a full refresh."""
    return mart.served(
        _prepare_stale_mart(Inputs(spark, data_dir), MartRefresh.rebuild).rebuild()
    )


def refresh_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart, load the landed data, then overwrite and return only the affected days."""
    refresh = _prepare_stale_mart(Inputs(spark, data_dir), MartRefresh.update)
    affected_days = refresh.refresh_touched_days()
    return mart.served(
        refresh.target.read().filter(
            build_date_predicate("complaint_date", affected_days)
        )
    )


def track_mart_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the mart, load daily batches without refreshing it and report its staleness against the views."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    warehouse.renew_snapshot(RAW_COMPLAINTS)
    MartRefresh.of(warehouse).rebuild()
    return staleness.load_daily_batches(warehouse, *inputs.landed())


def resume_interrupted_run(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2025, 6, 28)
) -> DataFrame:
    """Interrupt the page load at `stop_at`, resume it and return the staged complaints."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    pages = inputs.pages()
    try:
        runs.load_pending_pages(warehouse, pages, stop_at=stop_at)
    except runs.RunInterruptedError as exc:
        logger.error("the load failed and is resumed: %s", exc)
        runs.load_pending_pages(warehouse, pages)
    return complaints.stage(warehouse.table(RAW_COMPLAINTS).read())


def upsert_current_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed complaints into the current-version table in daily batches and return each row's merge action."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    upserts.update_current_complaints(warehouse)
    report = load.load_complaints(warehouse, inputs.pages())
    merged = upserts.with_merge_action(
        upserts.update_current_complaints(warehouse), report.first_id
    )
    return merged.select(
        "unique_key", "ingested_at", *schemas.COMPLAINT_DETAILS, "action"
    )


def upsert_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed readings in daily batches, keeping the latest revision of each reading."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    upserts.update_latest_readings(warehouse)
    load.load_weather(warehouse, inputs.responses(), inputs.read("stations"))
    return upserts.update_latest_readings(warehouse).select(
        *upserts.READING_KEY, "value", "ingested_at"
    )


def quarantine_rejected_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw complaints that staging drops and return them with their rejection reasons."""
    quarantined = review.quarantine_rejected(Inputs(spark, data_dir).warehouse())
    return quarantined.select(
        "ingest_id", "unique_key", "created_date", "reason", "superseded_by"
    )


def publish_dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's twelve datasets from a single mart and return the row count of each."""
    warehouse = Inputs(spark, data_dir).warehouse()
    MartRefresh.of(warehouse).rebuild()
    datasets = publish.publish_dashboard(warehouse)
    return union_by_name(
        *(
            df.agg(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
            for name, df in datasets.items()
        )
    )


def export_recent_complaints(
    spark: SparkSession, data_dir: str, run_day: date = date(2025, 7, 1)
) -> DataFrame:
    """Export the last 90 days of staged complaints as paginated JSON and return each record's page and position."""
    exported = publish.export_complaints(Inputs(spark, data_dir).warehouse(), run_day)
    return exported.select("unique_key", "created_at", "page_no", "position")


def _prepare_stale_mart(
    inputs: Inputs, build_mart: Callable[[MartRefresh], DataFrame]
) -> MartRefresh:
    warehouse = inputs.warehouse()
    build_mart(MartRefresh.of(warehouse))
    pages, responses, stations = inputs.landed()
    run_concurrently(
        inputs.spark,
        lambda: load.load_complaints(warehouse, pages),
        lambda: load.load_weather(warehouse, responses, stations),
    )
    return MartRefresh.of(warehouse)
