"""Spark session helpers and default settings tuned for these jobs. The library also runs on any other session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"
LARGE_ROW_BATCH_SIZE = 32
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SORTED_SPLIT_BYTES = 16 << 20

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JVM case mappings produce the same names here and avoid ICU initialization on every executor.
    "spark.sql.icu.caseMappingsEnabled": "false",
    # Capturing the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave `master` unset under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("civicsky").config(
        map={**DEFAULT_SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same settings, which can be changed without affecting `spark`."""
    clone = spark.newSession()
    for name, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        # A later `getOrCreate` can leave static configs on a session, where they have no effect and cannot be set.
        with suppress(AnalysisException):
            clone.conf.set(name, value)
    return clone


def clone_with_small_batches(spark: SparkSession) -> SparkSession:
    """Clone the session with a small Parquet reader batch size, so narrow scans on `spark` are not slowed down.

    Spark's default of 4,096 rows per batch overflows the reader when each row holds a 1 MB response body.
    """
    clone = clone_session(spark)
    clone.conf.set(
        READER_BATCH_SIZE_KEY,
        min(LARGE_ROW_BATCH_SIZE, int(spark.conf.get(READER_BATCH_SIZE_KEY))),
    )
    return clone


def clone_with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with small input splits, so a larger table produces more tasks rather than larger ones.

    To deduplicate versions before the shuffle, a task sorts its entire input, at about ten times its Parquet size.
    """
    clone = clone_session(spark)
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(MAX_PARTITION_BYTES_KEY).lower()
    ).groups()
    clone.conf.set(
        MAX_PARTITION_BYTES_KEY,
        min(SORTED_SPLIT_BYTES, int(size) * 1024 ** "bkmgtp".index(unit or "b")),
    )
    return clone


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a scan from a cloned session to `spark`."""
    # A scan keeps the settings of its own session, and a union belongs to the session of its left side.
    return (
        df
        if df.sparkSession is spark
        else spark.sql("SELECT 1").limit(0).to(df.schema).union(df)
    )


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting for the actions that run inside the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
