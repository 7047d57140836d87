"""Streaming jobs. Each runs until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from civicsky import schemas
from civicsky.plans import mart
from civicsky.queries.inputs import Inputs
from civicsky.streaming import ingest, live
from civicsky.warehouse import RAW_COMPLAINTS, RAW_WEATHER


def stream_load_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pages into an empty raw table, loading each record exactly once."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.blank_warehouse().create()
    ingest.ingest_complaints(warehouse, inputs.stream("complaint_pages"))
    raw_df = warehouse.table(RAW_COMPLAINTS).read()
    return raw_df.select(
        "page_id", "position", "ingested_at", *schemas.COMPLAINT_FIELDS, "quality_flag"
    )


def stream_load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed station responses into an empty raw table, loading each reading exactly once."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.blank_warehouse().create()
    ingest.ingest_weather(
        warehouse, inputs.stream("weather_responses"), inputs.read("stations")
    )
    raw_df = warehouse.table(RAW_WEATHER).read()
    return raw_df.select(
        "response_id", "position", *schemas.RAW_WEATHER.fieldNames()
    ).drop("ingest_id")


def stream_latest_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each complaint's latest version and delivery count from a stream."""
    inputs = Inputs(spark, data_dir)
    return live.track_latest_complaints(
        inputs.blank_warehouse(), inputs.stream("raw_complaints")
    )


def stream_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily borough weather from a stream of readings and revisions."""
    inputs = Inputs(spark, data_dir)
    return live.track_daily_weather(
        inputs.blank_warehouse(), inputs.stream("raw_weather")
    )


def stream_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the mart from complaint and weather streams, accepting arbitrarily late data."""
    inputs = Inputs(spark, data_dir)
    streams = inputs.stream("raw_complaints"), inputs.stream("raw_weather")
    return mart.served(live.track_mart(inputs.blank_warehouse(), *streams))


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming complaints with a missing key, an invalid date or an unknown borough, per hour."""
    inputs = Inputs(spark, data_dir)
    return live.track_ingest_health(
        inputs.blank_warehouse(), inputs.stream("raw_complaints")
    )
