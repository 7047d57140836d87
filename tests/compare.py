"""Helpers for comparing query results with each other and with reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from civicsky import schemas
from civicsky.queries.statements import statement


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in schemas.INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement(query_name)).to_arrow_table()


def get_reference_rows(query_name: str, data_dir: str) -> list[dict]:
    return run_reference_sql(query_name, data_dir).to_pylist()


def to_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    result = result.toArrow() if isinstance(result, DataFrame) else result
    return result.to_pylist() if isinstance(result, pa.Table) else result


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats with relative or absolute `tolerance`."""
    actual, expected = (
        sorted(to_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_reference_sql(query_name, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def _sort_key(row: dict) -> str:
    return repr(
        [
            (name, row[name])
            for name in sorted(row)
            if not isinstance(row[name], float | None)
        ]
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
