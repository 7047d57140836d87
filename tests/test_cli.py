"""End-to-end CLI tests, from landed JSON files to published results. Malformed files are synthetic test data."""

import json
import os
from datetime import datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from civicsky import rules
from civicsky.cli import main
from civicsky.queries.catalog import all_queries
from civicsky.scratch import get_application_folder
from civicsky.sources import landing
from civicsky.warehouse import MART, RAW_COMPLAINTS, RUN_LOG, Warehouse
from tests import samples
from tests.compare import assert_matches_sql
from tests.samples import NOON, record


def write_landing_file(path: Path, body) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body if isinstance(body, str) else json.dumps(body, indent=1))
    fetched_at = NOON.replace(tzinfo=ZoneInfo("America/New_York")).timestamp()
    os.utime(path, (fetched_at, fetched_at))


@pytest.fixture
def landed(tmp_path) -> Path:
    folder = tmp_path / "landed"
    samples.append_parquet_file(folder, "stations", samples.STATIONS)
    write_landing_file(
        folder / "complaints/1/1.json", [record("a"), record("b", borough="BX")]
    )
    write_landing_file(folder / "complaints/1/notes.json", "not a page")
    write_landing_file(
        folder / "weather/1/7_M1.json",
        {"results": [{"date": "2025-06-24", "datatype": "TMAX", "value": 28}]},
    )
    return folder


def test_landing_files_are_read_with_input_table_columns(spark, landed):
    pages_df = (
        landing.read_pages(spark, str(landed)).drop("body", "file").orderBy("page_id")
    )
    assert pages_df.collect() == [
        (None, None, NOON, None, 200),
        (1, 1, NOON, None, 200),
    ]
    assert landing.read_responses(spark, str(landed)).drop(
        "body", "file"
    ).collect() == [(7, 1, NOON, "M1", 200)]


def test_zero_byte_page_fails_run_and_misnamed_file_is_reported(
    warehouse, landed, capsys
):
    write_landing_file(landed / "complaints/1/2.json", "")
    write_landing_file(landed / "complaints/1/3.json", [record("never reached")])
    write_landing_file(landed / "complaints/1/_being_written", "")
    assert main(["run", warehouse.root, str(landed), "--json"]) == 1
    assert "notes.json" in capsys.readouterr().out
    outcomes = {
        Path(row.file).name: row.outcome
        for row in warehouse.table("page_log").read().collect()
    }
    assert outcomes == {
        "1.json": "ok",
        "2.json": "malformed",
        "3.json": "ok",
        "notes.json": "misnamed",
    }
    assert warehouse.table(RAW_COMPLAINTS).read().count() == 2
    assert warehouse.table(RUN_LOG).read().isEmpty()


def test_read_stations_defaults_to_city_stations(spark, tmp_path):
    assert (
        dict(landing.read_stations(spark, str(tmp_path)).collect())
        == rules.CITY_STATIONS
    )


def test_unused_command_lists_only_unreferenced_folders(spark, warehouse, capsys):
    for table_name in ("replaced", "appended"):
        warehouse.table(table_name).append(spark.range(3))
    (old_part,) = warehouse.table("replaced").parts
    warehouse.table("replaced").replace(spark.range(1))
    warehouse.table("appended").append_batches(
        spark.range(2).selectExpr("id", "string(id) AS day"), "day"
    )
    assert main(["unused", warehouse.root]) == 0
    assert capsys.readouterr().out.splitlines() == [old_part.folder]


def test_daily_workflow_end_to_end(spark, tmp_path, landed, capsys):
    root = str(tmp_path / "warehouse")

    def run_cli(*args: str) -> str:
        assert main(args) == 0
        return capsys.readouterr().out.strip()

    scratch_dir = Path(get_application_folder(spark))
    initial_scratch_paths = set(scratch_dir.glob("*"))
    run_cli("backfill", root, str(landed), "--json")
    write_landing_file(landed / "complaints/2/2.json", [record("c")])
    write_landing_file(landed / "complaints/2/3.json", '[{"unique_key": "cut o')
    assert main(["run", root, str(landed), "--json"]) == 1

    statement = "SELECT concat(sum(complaint_count), ' ', max(temp_category)) FROM mart_complaints_weather"
    assert "3 Hot" in run_cli("sql", root, statement)
    assert "Bronx" in run_cli("query", "borough_breakdown", root)
    assert "Bronx" not in run_cli(
        "query", "resolution_by_borough", root, "--borough", "Manhattan"
    )
    assert (
        spark.read.parquet(run_cli("publish", root) + "/executive_summary")
        .first()
        .total_complaints
        == 3
    )
    exported_df = spark.read.json(
        run_cli("export", root, "--run-day", "2025-06-25"), multiLine=True
    )
    assert {
        datetime.fromisoformat(row.created_at) for row in exported_df.collect()
    } == {datetime(2025, 6, 24, 8)}
    for command in (
        ["refresh", root, "--full"],
        ["upsert", root],
        ["quarantine", root],
    ):
        run_cli(*command)
    assert Warehouse(spark, root).table("current_complaints").read().count() == 3
    assert set(scratch_dir.glob("*")) == initial_scratch_paths


def test_streaming_loads_each_landed_file_once(warehouse, landed):
    command = ["stream", warehouse.root, str(landed), "--json"]
    assert main(command) == 0
    write_landing_file(landed / "complaints/2/2.json", [record("c")])
    assert main(command) == 0
    assert sorted(
        row.unique_key for row in warehouse.table(RAW_COMPLAINTS).read().collect()
    ) == ["a", "b", "c"]
    assert (
        sum(row.complaint_count for row in warehouse.table(MART).read().collect()) == 3
    )


def test_warehouse_initializes_from_existing_tables(spark, tmp_path, awkward):
    root = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "output")
    assert main(["init", root, "--history", awkward]) == 0
    assert main(["resume", root, awkward]) == 0
    assert main(["query", "stage_complaints", root, "--output", output_dir]) == 0
    assert_matches_sql(
        spark.read.parquet(output_dir), "resume_interrupted_run", awkward
    )
    assert Warehouse(spark, root).table(RUN_LOG).read().count() == 10


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)
