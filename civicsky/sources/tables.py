"""Read-only access to a directory of input tables, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from civicsky import schemas
from civicsky.operators.skew import spread
from civicsky.session import (
    rebind_to_session,
    clone_with_small_batches,
    clone_with_small_splits,
)
from civicsky.sources.folders import Folder
from civicsky.sources.store import Table

# Maximum micro-batch input per core, which limits how much is reprocessed after a failure.
STREAM_BYTES_PER_CORE = 256 << 20

# Tables with multiple versions per key, which readers sort to find the latest record.
VERSIONED_TABLES = ("raw_complaints", "raw_weather")


@dataclass(frozen=True)
class InputTables:
    """Reader for the `schemas.INPUT_TABLES` in one directory. Each table is a file or a directory of files.

    The directory may also be a warehouse, in which case the current raw tables and run log are read.
    """

    spark: SparkSession
    folder: str

    def plain_path(self, name: str) -> str | None:
        """Return the path to `<name>.parquet`, or None if it does not exist."""
        return (
            f"{self.folder}/{name}.parquet"
            if Folder(self.spark, self.folder).has(f"{name}.parquet")
            else None
        )

    def paths(self, name: str) -> list[str]:
        """Return the paths to the table's Parquet data."""
        path = self.plain_path(name)
        return [path] if path else [part.folder for part in self._stored(name).parts]

    def read(self, name: str) -> DataFrame:
        schema = schemas.INPUT_TABLES[name]
        path = self.plain_path(name)
        if not path:
            return self._stored(name).read().select(*schema.names)
        session = (
            clone_with_small_splits(self.spark)
            if name in VERSIONED_TABLES
            else self._session_for(name)
        )
        return rebind_to_session(self.spark, session.read.schema(schema).parquet(path))

    def pages(self) -> DataFrame:
        """Read the landed complaint pages, partitioned for parallel parsing."""
        return spread(self.read("complaint_pages"), "page_id")

    def responses(self, name: str = "weather_responses") -> DataFrame:
        """Read the landed weather responses, partitioned for parallel parsing."""
        return spread(self.read(name), "response_id")

    def landed(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the complaint pages, weather responses and stations, in the order pipeline runs expect."""
        return self.pages(), self.responses(), self.read("stations")

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that processes each file once, including files added later."""
        if not self.plain_path(name):
            raise FileNotFoundError(f"{self.folder} holds no {name}.parquet to stream")
        reader = create_bounded_stream_reader(
            self._session_for(name), max_files_per_batch
        ).schema(schemas.INPUT_TABLES[name])
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _session_for(self, name: str) -> SparkSession:
        return (
            clone_with_small_batches(self.spark)
            if "body" in schemas.INPUT_TABLES[name].names
            else self.spark
        )

    def _stored(self, name: str) -> Table:
        table = Table(
            self.spark, f"{self.folder}/{name}", small_splits=name in VERSIONED_TABLES
        )
        if not table.exists:
            raise FileNotFoundError(f"{self.folder} holds no table {name}")
        return table


def create_bounded_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that limits each micro-batch by file count or total size."""
    if max_files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    return spark.readStream.option(
        "maxBytesPerTrigger",
        STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
