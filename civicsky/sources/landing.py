"""Read feed responses that a fetcher has saved to the landing zone as plain JSON files:

    <folder>/complaints/<attempt_id>/<page_id>.json
    <folder>/weather/<attempt_id>/<response_id>_<station_id>.json

Each file represents a successful request. Its modification time, read in the session time zone, is
the fetch time, so the session should use the city's time zone. Each file produces one row, with its URI in
`file`: a zero-byte file has an empty body, and a misnamed file has null IDs. Only names starting with
a dot or an underscore are ignored, so a fetcher can use them for in-progress writes.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from civicsky import rules, schemas
from civicsky.sources.folders import Folder
from civicsky.sources.outcomes import HTTP_OK
from civicsky.sources.tables import InputTables, create_bounded_stream_reader

logger = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_PATH_FIELD = StructField("file", schemas.TEXT)
_ID_PATTERN = r"(\d{1,18})"


def read_pages(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Read the complaint files with the `complaint_pages` schema plus a `file` column."""
    files_df = _read_landed_responses(
        spark,
        f"{folder}/complaints",
        rf"/{_ID_PATTERN}/{_ID_PATTERN}\.json$",
        ["attempt_id", "page_id"],
        streaming,
    )
    return files_df.to(StructType([*schemas.COMPLAINT_PAGES, _FILE_PATH_FIELD]))


def read_responses(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read the weather files with the `weather_responses` schema plus a `file` column."""
    pattern = rf"/{_ID_PATTERN}/{_ID_PATTERN}_([^/]+)\.json$"
    files_df = _read_landed_responses(
        spark, f"{folder}/weather", pattern, ["attempt_id", "response_id"], streaming
    )
    files_df = files_df.withColumn("station_id", F.regexp_extract("file", pattern, 3))
    return files_df.to(StructType([*schemas.WEATHER_RESPONSES, _FILE_PATH_FIELD]))


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stations to load from the folder's `stations.parquet`, falling back to the city's stations."""
    if Folder(spark, folder).has("stations.parquet"):
        return InputTables(spark, folder).read("stations")
    return spark.createDataFrame(list(rules.CITY_STATIONS.items()), schemas.STATIONS)


def _read_landed_responses(
    spark: SparkSession, folder: str, pattern: str, id_cols: list[str], streaming: bool
) -> DataFrame:
    return _files(spark, folder, streaming).select(
        F.col("path").alias("file"),
        *(
            F.regexp_extract("path", pattern, group).try_cast("long").alias(name)
            for group, name in enumerate(id_cols, 1)
        ),
        F.col("modificationTime").cast(schemas.TIME).alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        F.when(F.col("path").rlike(pattern), F.col("content").cast("string")).alias(
            "body"
        ),
    )


def _files(spark: SparkSession, folder: str, streaming: bool) -> DataFrame:
    """Read files recursively, adding the zero-byte files that Spark skips. Streaming reads can only warn about them."""
    reader = (
        (create_bounded_stream_reader(spark) if streaming else spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files_df = reader.option("recursiveFileLookup", True).load(folder)
    empty_files = Folder(spark, folder).empty_files()
    for path, _ in empty_files:
        logger.warning("%s has zero bytes", path)
    if streaming or not empty_files:
        return files_df
    empty_files_df = spark.createDataFrame(empty_files, "path string, modified long")
    return files_df.union(
        empty_files_df.select(
            "path", F.timestamp_millis("modified"), F.lit(0), F.lit(b"")
        )
    )
