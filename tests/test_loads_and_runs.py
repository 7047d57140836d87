"""Tests for the rows, logs and reports produced by loads and full runs. Malformed bodies are synthetic test data."""

from datetime import timedelta

import pytest

from civicsky.jobs import load, runs
from civicsky.jobs.refresh import MartRefresh
from civicsky.plans import complaints
from civicsky.queries import health, loading
from civicsky.sources.tables import InputTables
from civicsky.warehouse import MART, RAW_COMPLAINTS, RAW_WEATHER, RUN_LOG, Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, to_rows
from tests.samples import NOON, STATIONS, make_df, page, record, response, write_tables

TMAX_RESPONSE = {
    "results": [{"date": "2025-06-24T00:00:00", "datatype": "TMAX", "value": 20}]
}


def collect_column(df, column_name: str) -> list:
    return [row[column_name] for row in to_rows(df)]


@pytest.mark.parametrize(
    "query, statement, raw_table, request_id",
    [
        (loading.load_complaints, "stream_load_complaints", RAW_COMPLAINTS, "page_id"),
        (loading.load_weather, "stream_load_weather", RAW_WEATHER, "response_id"),
    ],
)
def test_loaded_rows_match_sql_and_get_increasing_ids(
    spark, data_dir, query, statement, raw_table, request_id
):
    loaded_df = query(spark, data_dir)
    assert_matches_sql(loaded_df.drop("ingest_id"), statement, data_dir)
    existing_ids = sorted(
        collect_column(InputTables(spark, data_dir).read(raw_table), "ingest_id")
    )
    ids = existing_ids + collect_column(
        loaded_df.orderBy(request_id, "position"), "ingest_id"
    )
    assert ids == sorted(set(ids))


def test_daily_runs_match_sql_and_get_new_run_ids(spark, data_dir):
    attempts_df = loading.daily_run(spark, data_dir)
    assert_matches_sql(attempts_df.drop("run_id"), "daily_run_counts", data_dir)
    assert attempts_df.filter("succeeded = isnull(run_id)").isEmpty()
    existing_ids = sorted(
        collect_column(InputTables(spark, data_dir).read(RUN_LOG), "run_id")
    )
    ids = existing_ids + collect_column(
        attempts_df.filter("succeeded").orderBy("ran_at", "attempt_id"), "run_id"
    )
    assert ids == sorted(set(ids))


def test_ingest_ids_increase_across_loads_with_extreme_page_ids(
    spark, warehouse, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected_keys = []
    for page_ids in ([5, 6], [-(2**63), 0, 2**63 - 1], [1]):
        pages = [
            page(page_id, [record(f"{page_id}/0"), record(f"{page_id}/1")])
            for page_id in reversed(page_ids)
        ]
        load.load_complaints(warehouse, make_df(spark, "complaint_pages", pages))
        expected_keys += [
            f"{page_id}/{position}" for page_id in page_ids for position in (0, 1)
        ]
    stored_df = warehouse.table(RAW_COMPLAINTS).read().orderBy("ingest_id")
    assert collect_column(stored_df, "unique_key") == expected_keys
    assert collect_column(stored_df, "ingest_id") == list(
        range(1, len(expected_keys) + 1)
    )


def test_load_applies_lookback_flags_dates_and_reports_rejected_pages(
    spark, warehouse, caplog
):
    dates = {
        "on the horizon": "2025-06-22T00:00:00",
        "just inside": "2025-06-22T00:00:00.001",
        "a day ahead": "2025-06-26T12:00:00",
        "further ahead": " 2025-06-26T12:00:01 ",
        "unreadable": "yesterday",
        "blank": " ",
    }
    pages = [
        page(1, [record(*item) for item in dates.items()]),
        page(2, "[{"),
        page(3, [record("x")], status=429),
    ]
    report = load.load_complaints(
        warehouse, make_df(spark, "complaint_pages", pages), lookback_days=3
    )

    assert dict(
        warehouse.table(RAW_COMPLAINTS)
        .read()
        .select("unique_key", "quality_flag")
        .collect()
    ) == {
        "just inside": None,
        "a day ahead": None,
        "further ahead": "FUTURE_DATE",
        "unreadable": "UNPARSEABLE_DATE",
        "blank": None,
    }
    assert (report.rows_appended, report.rejected_count) == (5, 2)
    assert dict(report.rejected.select("request_id", "outcome").collect()) == {
        2: "malformed",
        3: "http_error",
    }
    assert "2 of 3 landed answers" in caplog.text


def test_weather_lookback_is_inclusive_and_keeps_unparseable_dates(spark, warehouse):
    days = ["2025-06-19", "2025-06-20", "2025-06-25", "2025-06-26", "2025-02-30", None]
    body = {"results": [{"date": day and f"{day}T00:00:00"} for day in days]}
    responses_df = make_df(
        spark,
        "weather_responses",
        [response(1, body), response(2, body, station="elsewhere")],
    )
    report = load.load_weather(
        warehouse, responses_df, make_df(spark, "stations", STATIONS), lookback_days=5
    )
    assert collect_column(report.rows.orderBy("position"), "date") == [
        "2025-06-20",
        "2025-06-25",
        "2025-02-30",
        "",
    ]
    assert collect_column(report.rejected, "outcome") == ["unlisted_station"]


def test_failed_run_keeps_earlier_pages_but_is_not_logged(spark, warehouse):
    pages = [
        page(1, [record("kept")], attempt=1),
        page(2, None, attempt=1, status=None),
        page(3, [record("never reached")], attempt=1),
        page(4, [record("fine")], attempt=2),
    ]
    responses = [
        response(1, TMAX_RESPONSE, attempt=1),
        response(2, "<p>", attempt=2, at=NOON + timedelta(minutes=5)),
        response(3, TMAX_RESPONSE, attempt=3),
    ]
    input_dfs = (
        make_df(spark, "complaint_pages", pages),
        make_df(spark, "weather_responses", responses),
        make_df(spark, "stations", STATIONS),
    )
    report = runs.run_attempts(warehouse, *input_dfs)

    assert (
        report.failed_count,
        report.checks.clean_rows,
        report.checks.join_rate_ok,
    ) == (1, 2, True)
    assert sorted(collect_column(spark.table("stg_complaints"), "unique_key")) == [
        "fine",
        "kept",
    ]
    assert collect_column(warehouse.table(RAW_WEATHER).read(), "response_id") == [3]
    logged_runs = sorted(spark.table("logged_runs").collect())
    assert logged_runs == [(1, NOON, 0, 1), (2, NOON + timedelta(minutes=5), 1, 0)]


def test_count_exceeding_int32_is_logged_in_full_and_never_silently_downcast(
    spark, warehouse, tmp_path, monkeypatch
):
    original_total = runs.total
    monkeypatch.setattr(runs, "total", lambda name: original_total(name) * 2**31)
    folder = write_tables(tmp_path / "landed", complaint_pages=[page(1, [record("a")])])
    report = runs.run_attempts(warehouse, *InputTables(spark, folder).landed())
    assert report.attempts.first().rows_complaints == 2**31
    assert health.last_runs(spark, warehouse.root).first().rows_complaints == 2**31
    assert (
        health.last_run_text(spark, warehouse.root).first().total_complaint_rows
        == 2**31
    )
    with pytest.raises(Exception, match="does not fit 32 bits"):
        loading.daily_run(spark, folder).collect()


def test_run_is_not_logged_when_mart_refresh_fails(
    spark, warehouse, awkward, monkeypatch
):
    def fail_refresh(_refresh):
        raise OSError("made-up crash")

    monkeypatch.setattr(MartRefresh, "update", fail_refresh)
    with pytest.raises(OSError, match="made-up crash"):
        runs.run_attempts(warehouse, *InputTables(spark, awkward).landed())
    assert warehouse.table(RUN_LOG).read().isEmpty()
    assert not warehouse.table(RAW_COMPLAINTS).read().isEmpty()


def test_repeated_backfill_leaves_mart_unchanged(spark, tmp_path, awkward):
    warehouse = Warehouse(spark, str(tmp_path))
    input_dfs = InputTables(spark, awkward).landed()
    runs.backfill(warehouse, *input_dfs)
    initial_mart_df = warehouse.table(MART).read()
    runs.backfill(warehouse, *input_dfs)
    assert_same_rows(warehouse.table(MART).read(), initial_mart_df, tolerance=0)


@pytest.mark.parametrize("hours_until_stop", [0, 2])
def test_interrupted_load_resumes_from_persisted_state(
    spark, warehouse, hours_until_stop
):
    boroughs = ["MN", "BX", "BK", "QN"]
    pages_df = make_df(
        spark,
        "complaint_pages",
        [
            page(
                hour,
                [record("moving", borough=borough), record(borough)],
                at=NOON + timedelta(hours=hour),
            )
            for hour, borough in enumerate(boroughs)
        ],
    )
    with pytest.raises(runs.RunInterruptedError):
        runs.load_pending_pages(
            warehouse, pages_df, stop_at=NOON + timedelta(hours=hours_until_stop)
        )
    assert warehouse.table(RAW_COMPLAINTS).read().count() == 2 * hours_until_stop
    assert warehouse.table(RUN_LOG).read().isEmpty()

    reopened = Warehouse(spark, warehouse.root)
    assert (
        runs.load_pending_pages(reopened, pages_df).rows_appended
        == 8 - 2 * hours_until_stop
    )
    assert collect_column(reopened.table(RUN_LOG).read(), "rows_complaints") == [8]
    assert runs.load_pending_pages(reopened, pages_df).rows_appended == 0
    assert sorted(
        collect_column(reopened.table(RUN_LOG).read(), "rows_complaints")
    ) == [0, 8]
    staged_df = complaints.stage(
        reopened.table(RAW_COMPLAINTS).read(), ["unique_key", "borough"]
    )
    assert dict(staged_df.collect()) == {"moving": "Queens"} | dict.fromkeys(
        boroughs, "Manhattan"
    )
