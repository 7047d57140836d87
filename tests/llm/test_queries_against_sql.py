import duckdb
import pytest

from civicsky.llm import queries
from civicsky.queries.statements import statement
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "repeated_passages", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, typical, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{typical}/{table}.parquet").create_view(table)
        expected = connection.sql(statement(name, "civicsky.llm")).to_arrow_table()
    actual = getattr(queries, name)(spark, typical).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
