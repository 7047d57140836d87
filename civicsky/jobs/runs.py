"""End-to-end pipeline runs: load, refresh, log and validate. A failed run keeps its raw rows but is not logged."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from civicsky import rules
from civicsky.functions.stats import total
from civicsky.functions.times import timestamp_ntz_literal
from civicsky.jobs import load
from civicsky.jobs.refresh import MartRefresh
from civicsky.jobs.steps import run_concurrently
from civicsky.operators.frames import union_by_name
from civicsky.operators.skew import materialize_lookup, broadcast_if_small
from civicsky.plans import quality
from civicsky.scratch import ScratchScope, materialize
from civicsky.sources import complaint_feed, outcomes, weather_feed
from civicsky.sources.store import Table
from civicsky.warehouse import RAW_COMPLAINTS, RAW_WEATHER, RUN_LOG, Warehouse

logger = logging.getLogger(__name__)

_PAGE_KEY_COLUMNS = ["attempt_id", "page_id", "fetched_at"]


class RunInterruptedError(RuntimeError):
    """Raised when a load stops before all of its pages are written."""


@dataclass(frozen=True)
class RunReport:
    """The result of `run_attempts`."""

    attempts: DataFrame  # one row per attempt, including failed attempts
    failed_count: int
    misnamed_files: DataFrame  # landed files that match no attempt
    checks: Row  # result of `quality.mart_checks`


def run_attempts(
    warehouse: Warehouse,
    pages: DataFrame,
    responses: DataFrame,
    stations: DataFrame,
    complaint_lookback: int = rules.DAILY_COMPLAINT_LOOKBACK,
    weather_lookback: int = rules.DAILY_WEATHER_LOOKBACK,
) -> RunReport:
    """Process all landed fetch attempts, treating each as one run.

    A run fails at its first rejected page: earlier pages are loaded, while later pages and the run's
    weather data are skipped. Rejected weather responses never fail a run. Attempts are processed in one
    batch, so the number of Spark jobs does not grow with the number of attempts.
    """
    with ScratchScope():
        landed_pages, landed_weather = run_concurrently(
            warehouse.spark,
            lambda: load.land_pages(warehouse, pages),
            lambda: load.land_responses(warehouse, responses, stations),
        )
        failures = landed_pages.rejected.groupBy("attempt_id").agg(
            F.min("request_id").alias("failed_at")
        )
        failure_lookup = broadcast_if_small(
            failures, landed_pages.audit.figures["rejected"]
        )

        records = complaint_feed.records(landed_pages.parsed, complaint_lookback)
        records_to_load = records.join(failure_lookup, "attempt_id", "left").filter(
            "failed_at IS NULL OR page_id < failed_at"
        )
        complaints = load.append_records(
            warehouse.table(RAW_COMPLAINTS), records_to_load, landed_pages
        )

        readings = weather_feed.records(landed_weather.parsed, weather_lookback).join(
            failure_lookup, "attempt_id", "left_anti"
        )
        weather = load.append_records(
            warehouse.table(RAW_WEATHER), readings, landed_weather
        )

    run_log = warehouse.table(RUN_LOG)
    requests = landed_pages.audit.rows.unionByName(landed_weather.audit.rows)
    mart, attempts = run_concurrently(
        warehouse.spark,
        MartRefresh.of(warehouse).update,
        lambda: materialize(
            _summarize_attempts(
                requests, failures, complaints.rows, weather.rows, run_log
            )
        ),
    )
    lineage_columns = {
        "attempt_ids": F.array("attempt_id"),
        "last_ingest_id": F.lit(complaints.last_id),
    }
    logged = run_log.append(attempts.filter("succeeded").withColumns(lineage_columns))
    warehouse.register_views()

    misnamed_files = requests.filter(F.col("outcome") == outcomes.MISNAMED).select(
        "file"
    )
    report = RunReport(
        attempts,
        attempts.count() - logged.count,
        misnamed_files,
        quality.mart_checks(mart).first(),
    )
    if report.failed_count:
        logger.error(
            "%d runs failed at a bad page and were not logged", report.failed_count
        )
    if not (report.checks.join_rate_ok and report.checks.borough_rate_ok):
        logger.warning("the mart misses a quality target: %s", report.checks)
    return report


def backfill(
    warehouse: Warehouse, pages: DataFrame, responses: DataFrame, stations: DataFrame
) -> RunReport:
    """Run the initial load: create the tables, then process the attempts with the backfill lookback."""
    lookback = rules.BACKFILL_LOOKBACK
    return run_attempts(
        warehouse.create(), pages, responses, stations, lookback, lookback
    )


def load_pending_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    lookback_days: int = rules.BACKFILL_LOOKBACK,
    stop_at: datetime | None = None,
) -> load.LoadReport:
    """Load the pages that are not yet in the raw table and log the run. Safe to rerun.

    If `stop_at` is set, only pages fetched before that time are loaded. If any remain, the run counts
    as failed: it writes no log entry and raises `RunInterruptedError`, and the next run resumes from there.
    The log entry records the latest fetch time and counts all rows from these pages not already logged.
    """
    raw_table = warehouse.table(RAW_COMPLAINTS)
    loaded_parts = [
        part for part in raw_table.parts if not part.is_imported
    ]  # imported parts have no page lineage
    existing_rows = raw_table.read(loaded_parts).withColumnRenamed(
        "ingested_at", "fetched_at"
    )
    landed_keys = materialize(pages.select(*_PAGE_KEY_COLUMNS))
    pending_keys = materialize_lookup(
        landed_keys.join(
            existing_rows.select(*_PAGE_KEY_COLUMNS).distinct(),
            _PAGE_KEY_COLUMNS,
            "left_anti",
        )
    )

    is_before_cutoff = (
        F.col("fetched_at") < timestamp_ntz_literal(stop_at) if stop_at else F.lit(True)
    )
    pages_to_load = pages.join(
        pending_keys,
        [pages[name].eqNullSafe(pending_keys[name]) for name in _PAGE_KEY_COLUMNS],
        "left_semi",
    ).filter(is_before_cutoff)
    report = load.load_complaints(warehouse, pages_to_load, lookback_days)
    if not pending_keys.filter(~is_before_cutoff).isEmpty():
        raise RunInterruptedError(
            f"stopped at {stop_at} after storing {report.rows_appended} rows"
        )

    run_log = warehouse.table(RUN_LOG)
    unlogged_count = _find_unlogged_complaints(
        existing_rows.join(
            broadcast_if_small(landed_keys), _PAGE_KEY_COLUMNS, "left_semi"
        ),
        run_log,
    ).count()
    run_log.append(
        landed_keys.agg(
            F.lit(_next_run_id(run_log)).alias("run_id"),
            F.coalesce(F.max("fetched_at"), F.localtimestamp()).alias("ran_at"),
            F.lit(unlogged_count + report.rows_appended).alias("rows_complaints"),
            F.lit(0).alias("rows_weather"),
            F.collect_set("attempt_id").alias("attempt_ids"),
            F.lit(report.last_id).alias("last_ingest_id"),
        )
    )
    return report


def _find_unlogged_complaints(raw_rows: DataFrame, run_log: Table) -> DataFrame:
    """Return the raw complaints not counted in the run log because their run failed or was interrupted."""
    watermarks = run_log.read().select(
        F.explode("attempt_ids").alias("attempt_id"), "last_ingest_id"
    )
    watermarks = materialize_lookup(
        watermarks.groupBy("attempt_id").agg(
            F.max("last_ingest_id").alias("last_ingest_id")
        )
    )
    return raw_rows.join(watermarks, "attempt_id", "left").filter(
        "last_ingest_id IS NULL OR ingest_id > last_ingest_id"
    )


def _summarize_attempts(
    requests: DataFrame,
    failures: DataFrame,
    complaints: DataFrame,
    weather: DataFrame,
    run_log: Table,
) -> DataFrame:
    """Return one row per attempt with its loaded row counts and, if it succeeded, its run log fields."""
    inputs = (
        requests.select("attempt_id", "fetched_at"),
        failures,
        complaints.select("attempt_id", F.lit(1).alias("rows_complaints")),
        weather.select("attempt_id", F.lit(1).alias("rows_weather")),
    )
    count_columns = ("rows_complaints", "rows_weather")
    attempts = (
        union_by_name(*inputs)
        .filter(F.col("attempt_id").isNotNull())
        .groupBy("attempt_id")
        .agg(
            (F.count("failed_at") == 0).alias("succeeded"),
            F.max("fetched_at").alias("ended_at"),
            *(total(name).alias(name) for name in count_columns),
        )
    )
    run_id = F.monotonically_increasing_id() + _next_run_id(run_log)
    return attempts.orderBy("ended_at", "attempt_id").select(
        "attempt_id",
        "succeeded",
        F.when(F.col("succeeded"), run_id).alias("run_id"),
        F.when(F.col("succeeded"), F.col("ended_at")).alias("ran_at"),
        *count_columns,
    )


def _next_run_id(run_log: Table) -> int:
    return run_log.read().agg(F.zeroifnull(F.max("run_id"))).first()[0] + 1
