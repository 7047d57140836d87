"""Tests for data freshness: views, published datasets and reports reflect all loads and never use a stale mart."""

from datetime import date, timedelta

import pytest

from civicsky.jobs import load, publish, runs, staleness
from civicsky.jobs.refresh import MartRefresh
from civicsky.plans import complaints, weather
from civicsky.queries import dashboard, health, loading, staging
from civicsky.sources.tables import InputTables
from civicsky.streaming import ingest
from civicsky.warehouse import MART, RAW_COMPLAINTS, RAW_WEATHER, Warehouse
from tests.compare import assert_same_rows
from tests.samples import (
    NOON,
    STATIONS,
    append_parquet_file,
    make_complaint,
    make_df,
    page,
    reading,
    record,
    response,
    write_tables,
)

TMAX_RESPONSE = {
    "results": [{"date": "2025-06-24T00:00:00", "datatype": "TMAX", "value": 20}]
}
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def get_staged_keys(spark) -> list[str]:
    return sorted(
        row.unique_key
        for row in spark.sql("SELECT unique_key FROM stg_complaints").collect()
    )


def test_views_pick_up_files_added_to_input_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_complaints=[make_complaint(1, "a")])
    staging.stage_complaints(spark, data_dir)
    staging.stage_weather_daily(spark, data_dir)
    assert (get_staged_keys(spark), spark.table("stg_weather_daily").count()) == (
        ["a"],
        0,
    )
    append_parquet_file(tmp_path, "raw_complaints", [make_complaint(2, "b")])
    append_parquet_file(tmp_path, "raw_weather", [reading(1, "2025-06-24", "TMAX", 20)])
    assert (get_staged_keys(spark), spark.table("stg_weather_daily").count()) == (
        ["a", "b"],
        2,
    )


def test_views_reflect_batch_resumed_and_streaming_loads_of_own_warehouse_only(
    spark, warehouse, tmp_path
):
    def make_pages_df(page_id, key):
        return make_df(spark, "complaint_pages", [page(page_id, [record(key)])])

    warehouse.register_views()
    load.load_complaints(warehouse, make_pages_df(1, "loaded"))
    assert get_staged_keys(spark) == ["loaded"]
    runs.load_pending_pages(warehouse, make_pages_df(2, "resumed"))
    assert get_staged_keys(spark) == ["loaded", "resumed"]

    landing_tables = {
        "complaint_pages": [page(3, [record("streamed")])],
        "weather_responses": [response(1, TMAX_RESPONSE)],
    }
    inputs = InputTables(spark, write_tables(tmp_path / "landed", **landing_tables))
    ingest.ingest_complaints(warehouse, inputs.stream("complaint_pages"))
    ingest.ingest_weather(
        warehouse, inputs.stream("weather_responses"), inputs.read("stations")
    )
    load.load_complaints(
        Warehouse(spark, str(tmp_path / "other")).create(), make_pages_df(4, "foreign")
    )
    assert (get_staged_keys(spark), spark.table("stg_weather_daily").count()) == (
        ["loaded", "resumed", "streamed"],
        2,
    )


def test_publish_after_resumed_load_includes_all_rows_and_run_log_reconciles(
    spark, warehouse
):
    def make_pages_df(*rows):
        return make_df(spark, "complaint_pages", list(rows))

    logged_page = page(1, [record("a")])
    pre_failure_page = page(2, [record("b")], attempt=2)
    empty_weather_inputs = make_df(spark, "weather_responses", []), make_df(
        spark, "stations", STATIONS
    )
    runs.run_attempts(
        warehouse,
        make_pages_df(logged_page, pre_failure_page, page(3, None, attempt=2)),
        *empty_weather_inputs,
    )
    retry_df = make_pages_df(
        logged_page,
        pre_failure_page,
        page(4, [record("c")], 2),
        page(5, [record("d")], 2, NOON + HOUR),
    )
    with pytest.raises(runs.RunInterruptedError):
        runs.load_pending_pages(warehouse, retry_df, stop_at=NOON + HOUR)
    runs.load_pending_pages(warehouse, retry_df)

    datasets = publish.publish_dashboard(warehouse)
    assert datasets["executive_summary"].first().total_complaints == 4
    assert sorted(datasets["last_runs"].collect()) == [
        (1, NOON, 1, 0, 2),
        (2, NOON + HOUR, 3, 0, 1),
    ]
    assert health.ingest_reconciliation(spark, warehouse.root).collect() == [
        (NOON.date(), 2, 4, 4, 0, 0, True)
    ]


@pytest.fixture(scope="module")
def with_mart(spark, tmp_path_factory, awkward) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("served"))).create(
        InputTables(spark, awkward)
    )
    MartRefresh.of(warehouse).update()
    return warehouse


def test_queries_bypass_stale_mart_without_modifying_it(spark, warehouse):
    MartRefresh.of(warehouse).update()
    load.load_complaints(
        warehouse, make_df(spark, "complaint_pages", [page(1, [record("a")])])
    )
    assert (
        dashboard.executive_summary(spark, warehouse.root).first().total_complaints == 1
    )
    assert (
        dashboard.sliced_type_totals(spark, warehouse.root, None, None, None).count()
        == 1
    )
    assert warehouse.table(MART).read().isEmpty()


def test_staleness_accumulates_across_daily_loads(spark, tmp_path):
    null_type_fields = {"complaint_type": None, "borough": "QN"}
    updated_record = record("b", borough="SI", closed_date="2025-06-24T09:00:00")
    data_dir = write_tables(
        tmp_path,
        raw_complaints=[
            make_complaint(1, "a"),
            make_complaint(2, "b", borough="BK"),
            make_complaint(3, "c", **null_type_fields),
        ],
        complaint_pages=[
            page(1, [updated_record, record("d", **null_type_fields)]),
            page(2, None, at=NOON + 3 * DAY),
        ],
        weather_responses=[response(1, TMAX_RESPONSE, at=NOON + DAY)],
    )
    assert sorted(loading.track_mart_staleness(spark, data_dir).collect()) == [
        (date(2025, 6, 25), 4, 1, 0, 1, 1, 1, 0),
        (date(2025, 6, 26), 4, 1, 2, 1, 1, 1, 1),
        (date(2025, 6, 28), 4, 1, 2, 1, 1, 1, 1),
    ]


def test_staleness_tracking_stages_history_only_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_complaints=[make_complaint(i, f"old{i}") for i in range(9)],
        raw_weather=[reading(1, "2025-06-23", "TMAX", 18)],
        complaint_pages=[page(1, [record("a")]), page(2, [record("b")], at=NOON + DAY)],
    )
    assert [
        row.clean_rows
        for row in sorted(loading.track_mart_staleness(spark, data_dir).collect())
    ] == [10, 11]
    for view_name in (complaints.VIEW_NAME, weather.VIEW_NAME):
        files = spark.table(view_name).inputFiles()
        assert files and not [file for file in files if data_dir in file]


def test_single_partition_daily_batch_is_repartitioned_to_default_parallelism(
    spark, warehouse, monkeypatch
):
    partition_counts = []
    for loader_name in ("load_complaints", "load_weather"):
        monkeypatch.setattr(
            load,
            loader_name,
            lambda _, df, *stations: partition_counts.append(df.rdd.getNumPartitions()),
        )
    pages_df = make_df(spark, "complaint_pages", [page(1, [record("a")])]).coalesce(1)
    responses_df = make_df(
        spark, "weather_responses", [response(1, TMAX_RESPONSE)]
    ).coalesce(1)
    MartRefresh.of(warehouse).rebuild()
    staleness.load_daily_batches(
        warehouse, pages_df, responses_df, make_df(spark, "stations", STATIONS)
    )
    assert partition_counts == [spark.sparkContext.defaultParallelism] * 2


def test_snapshot_backed_views_match_full_restaging(spark, warehouse):
    history = [
        make_complaint(i, key)
        for i, key in enumerate(["", "moved", "spoilt", "tied", *"abcdefghijkl"])
    ]
    history += [
        make_complaint(20, "undated", at=None),
        make_complaint(21, "hidden", "soon"),
        make_complaint(22, "mended", "soon"),
    ]
    corrections = [
        make_complaint(30, "moved", at=NOON + HOUR, borough="SI", complaint_type=None),
        make_complaint(31, "spoilt", "soon", at=None),
        make_complaint(32, "tied", borough="BK"),
        make_complaint(33, "undated", at=NOON + DAY, borough="QN"),
        make_complaint(34, "hidden", at=NOON - HOUR),
        make_complaint(35, "mended"),
        make_complaint(36, "new"),
        make_complaint(37, None),
    ]
    batches = [
        (
            history,
            [reading(day, f"2025-06-0{day}", "TMAX", 20) for day in range(1, 9)],
            1,
        ),
        (
            corrections,
            [
                reading(10, "2025-06-01", "TMAX", 19),
                reading(11, "2025-06-02", "TMIN", 5),
            ],
            1,
        ),
        (
            [
                make_complaint(40, "mended", "2020-01-01T00:00:00"),
                make_complaint(41, "", incident_zip="10001"),
            ],
            [
                reading(20, "2025-06-03", "TMAX", 21),
                reading(21, "2025-06-20", None, None),
                reading(22, "", "TMAX", 1),
            ],
            2,
        ),
    ]
    warehouse.register_views()
    for complaint_rows, readings, expected_version in batches:
        for table_name, layer, rows in [
            (RAW_COMPLAINTS, complaints, complaint_rows),
            (RAW_WEATHER, weather, readings),
        ]:
            warehouse.table(table_name).append(make_df(spark, table_name, rows))
            warehouse.renew_snapshot(table_name)
            assert warehouse.table(f"{table_name}_snapshot").version == expected_version
            assert_same_rows(
                spark.table(layer.VIEW_NAME),
                layer.stage(warehouse.table(table_name).read()),
            )


def test_weather_changes_are_counted_only_for_groups_in_both_marts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_complaints=[
            make_complaint(1, "stays"),
            make_complaint(2, "moves", complaint_type="heat"),
        ],
        raw_weather=[reading(1, "2025-06-24", "TMAX", 18)],
        complaint_pages=[page(1, [record("moves", complaint_type="rats")])],
        weather_responses=[response(1, TMAX_RESPONSE)],
    )
    assert loading.track_mart_staleness(spark, data_dir).collect() == [
        (NOON.date(), 2, 0, 2, 1, 1, 0, 1)
    ]
