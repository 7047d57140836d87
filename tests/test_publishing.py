"""Tests for the files that consumers read from a published release directory."""

import json
from datetime import date
from pathlib import Path

import pytest
from civicsky.jobs import publish
from civicsky.plans import complaints
from civicsky.sources.tables import InputTables
from civicsky.warehouse import Warehouse
from tests.compare import get_reference_rows


@pytest.fixture
def filled(spark, tmp_path, awkward) -> Warehouse:
    return Warehouse(spark, str(tmp_path)).create(InputTables(spark, awkward))


def get_current_release_path(warehouse: Warehouse, name: str) -> Path:
    return Path(warehouse.current_release(name).removeprefix("file:"))


def test_export_writes_ordered_json_pages_and_replaces_previous_release(
    filled, awkward, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sorted_rows = sorted(
        get_reference_rows("export_recent_complaints", awkward),
        key=lambda row: row["position"],
    )
    keys = [row["unique_key"] for row in sorted_rows]

    for page_size in (40, len(keys)):
        publish.export_complaints(filled, date(2025, 7, 1), page_size=page_size)
        files = sorted(
            get_current_release_path(filled, publish.COMPLAINT_EXPORT).glob(
                "page_no=*/part-*"
            )
        )
        pages = [json.loads(file.read_text(encoding="utf-8")) for file in files]
        expected = [
            keys[start : start + page_size] for start in range(0, len(keys), page_size)
        ]
        assert [[record["unique_key"] for record in page] for page in pages] == expected
        assert {tuple(record) for page in pages for record in page} == {
            complaints.COLUMNS
        }
