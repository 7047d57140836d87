"""Read and write Parquet folders bucketed by key, so that joins on that key do not shuffle them.

Spark tracks bucketing only in its catalog. A folder is registered as an external table only while it is
being written or opened, which leaves no catalog entries behind and requires no persistent metastore.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_bucketed(
    df: DataFrame, folder: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write one sorted file per bucket into a new folder."""
    writer = (
        df.repartition(num_buckets, *keys)
        .write.format("parquet")
        .bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, path=folder)


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    schema_ddl = schema.toDDL()
    key_list = ", ".join(keys)
    bucket_spec = (
        f"CLUSTERED BY ({key_list}) SORTED BY ({key_list}) INTO {num_buckets} BUCKETS"
    )
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION {{folder}}",
            folder=folder,
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"civicsky_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
