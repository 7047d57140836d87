"""Tests for reading a folder of input tables."""

from pathlib import Path

import pytest

from civicsky.queries import loading
from civicsky.sources.tables import InputTables


@pytest.mark.parametrize("access", [InputTables.read, InputTables.stream])
def test_missing_table_raises_file_not_found(spark, tmp_path, access):
    with pytest.raises(FileNotFoundError, match="raw_weather"):
        access(InputTables(spark, str(tmp_path)), "raw_weather")


def test_load_does_not_modify_input_folder(spark, awkward):
    def snapshot_files() -> dict[Path, bytes]:
        return {
            path: path.read_bytes()
            for path in Path(awkward).rglob("*")
            if path.is_file()
        }

    before = snapshot_files()
    assert loading.load_complaints(spark, awkward).count() > 0
    assert snapshot_files() == before
