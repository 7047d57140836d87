"""Track the staleness of the materialized mart while loads continue without a refresh."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsky.functions.times import timestamp_ntz_literal
from civicsky.jobs import load
from civicsky.jobs.steps import run_concurrently
from civicsky.operators.skew import repartition_filtered
from civicsky.plans import complaints, mart, weather
from civicsky.warehouse import MART, RAW_COMPLAINTS, RAW_WEATHER, Warehouse

STALENESS_LOG = "staleness_log"


def measure_staleness(warehouse: Warehouse, load_date: date | None) -> DataFrame:
    """Return one row of metrics comparing the materialized mart with the currently registered staging views."""
    staged_complaints, daily_weather = (
        warehouse.spark.table(module.VIEW_NAME) for module in (complaints, weather)
    )
    metrics = mart.staleness(
        warehouse.table(MART).read(), staged_complaints, daily_weather
    )
    return metrics.select(F.lit(load_date).cast("date").alias("load_date"), "*")


def load_daily_batches(
    warehouse: Warehouse, pages: DataFrame, responses: DataFrame, stations: DataFrame
) -> DataFrame:
    """Load one batch per fetch date, log the mart's staleness after each, and return the staleness log.

    The views are read once per day, so they are backed by snapshots to avoid restaging the full history each time.
    """
    warehouse.register_views()
    staleness_log = warehouse.table(STALENESS_LOG).create(
        measure_staleness(warehouse, None).schema
    )
    fetch_times = pages.select("fetched_at").union(responses.select("fetched_at"))
    pending_writes = []
    # Safe to collect: there is only one row per calendar day.
    for (day,) in sorted(
        fetch_times.select(F.to_date("fetched_at")).distinct().collect()
    ):
        run_concurrently(
            warehouse.spark,
            *pending_writes,
            partial(_load_day, warehouse, pages, responses, stations, day)
        )
        # A DataFrame captures the state of its views when it is created, so it can be evaluated during the next load.
        pending_writes = [
            partial(staleness_log.append, measure_staleness(warehouse, day))
        ]
    for write_log_entry in pending_writes:
        write_log_entry()
    return staleness_log.read()


def _load_day(
    warehouse: Warehouse,
    pages: DataFrame,
    responses: DataFrame,
    stations: DataFrame,
    day: date,
) -> None:
    day_filter = (F.col("fetched_at") >= timestamp_ntz_literal(day)) & (
        F.col("fetched_at") < timestamp_ntz_literal(day + timedelta(days=1))
    )

    def ingest_complaints() -> None:
        load.load_complaints(
            warehouse, repartition_filtered(pages.filter(day_filter), "page_id")
        )
        warehouse.renew_snapshot(RAW_COMPLAINTS)

    def ingest_weather() -> None:
        load.load_weather(
            warehouse,
            repartition_filtered(responses.filter(day_filter), "response_id"),
            stations,
        )
        warehouse.renew_snapshot(RAW_WEATHER)

    run_concurrently(warehouse.spark, ingest_complaints, ingest_weather)
