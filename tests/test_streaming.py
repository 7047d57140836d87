"""Tests that streaming results match batch results with out-of-order data, multiple runs, and crash recovery."""

import pytest

from civicsky.plans import mart
from civicsky.queries import streams
from civicsky.streaming import ingest, live
from civicsky.warehouse import RAW_COMPLAINTS, RAW_WEATHER
from tests.compare import assert_same_rows, run_reference_sql


def stream_load_complaints(warehouse, inputs):
    ingest.ingest_complaints(warehouse, inputs.stream("complaint_pages", 1))
    return warehouse.table(RAW_COMPLAINTS).read()


def stream_load_weather(warehouse, inputs):
    ingest.ingest_weather(
        warehouse, inputs.stream("weather_responses", 1), inputs.read("stations")
    )
    return warehouse.table(RAW_WEATHER).read()


def stream_latest_complaints(warehouse, inputs):
    return live.track_latest_complaints(warehouse, inputs.stream(RAW_COMPLAINTS, 1))


def stream_weather_daily(warehouse, inputs):
    return live.track_daily_weather(warehouse, inputs.stream(RAW_WEATHER, 1))


def stream_ingest_health(warehouse, inputs):
    return live.track_ingest_health(warehouse, inputs.stream(RAW_COMPLAINTS, 1))


def stream_mart(warehouse, inputs):
    return mart.served(
        live.track_mart(
            warehouse, inputs.stream(RAW_COMPLAINTS, 1), inputs.stream(RAW_WEATHER, 1)
        )
    )


def test_large_backlog_is_committed_in_multiple_micro_batches(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr("civicsky.sources.tables.STREAM_BYTES_PER_CORE", 1)
    loaded_df = streams.stream_load_complaints(spark, awkward)
    assert len({file.rpartition("/")[0] for file in loaded_df.inputFiles()}) == 2
    assert_same_rows(loaded_df, run_reference_sql("stream_load_complaints", awkward))
