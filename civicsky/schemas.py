"""Fixed schemas of the input and raw tables. No reader in the library infers a schema."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
TIME = TimestampNTZType()
READING_TYPE = DecimalType(10, 1)


def _schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# The fields of a complaint record. All are kept as strings until staging.
COMPLAINT_DETAILS = (
    "created_date",
    "closed_date",
    "complaint_type",
    "descriptor",
    "borough",
    "incident_zip",
    "latitude",
    "longitude",
    "agency",
    "status",
)
COMPLAINT_FIELDS = ("unique_key", *COMPLAINT_DETAILS)
COMPLAINT_RECORD = _schema(**dict.fromkeys(COMPLAINT_FIELDS, TEXT))

_INGESTION_METADATA = _schema(ingest_id=BIGINT, ingested_at=TIME)

RAW_COMPLAINTS = _schema(*_INGESTION_METADATA, *COMPLAINT_RECORD)
RAW_WEATHER = _schema(
    *_INGESTION_METADATA,
    station_id=TEXT,
    station_name=TEXT,
    date=TEXT,
    datatype=TEXT,
    value=READING_TYPE,
    attributes=TEXT
)
RUN_LOG = _schema(run_id=BIGINT, ran_at=TIME, rows_complaints=INT, rows_weather=INT)
STATIONS = _schema(station_id=TEXT, borough=TEXT)
STATION_SITES = _schema(
    site_id=BIGINT, station_id=TEXT, latitude=DoubleType(), longitude=DoubleType()
)

# Landed responses from the two feeds, one row per request.
COMPLAINT_PAGES = _schema(
    page_id=BIGINT,
    attempt_id=BIGINT,
    fetched_at=TIME,
    page_offset=INT,
    http_status=INT,
    body=TEXT,
)
WEATHER_RESPONSES = _schema(
    response_id=BIGINT,
    attempt_id=BIGINT,
    fetched_at=TIME,
    station_id=TEXT,
    http_status=INT,
    body=TEXT,
)
WEATHER_BACKFILLS = _schema(
    response_id=BIGINT, fetched_at=TIME, station_id=TEXT, http_status=INT, body=TEXT
)

# The warehouse adds lineage columns to each raw row. They are null for imported history.
STORED_COMPLAINTS = _schema(
    *RAW_COMPLAINTS, quality_flag=TEXT, attempt_id=BIGINT, page_id=BIGINT, position=INT
)
STORED_WEATHER = _schema(
    *RAW_WEATHER, attempt_id=BIGINT, response_id=BIGINT, position=INT
)

# Each run log row counts the raw complaints from `attempt_ids` up to `last_ingest_id` not counted by an earlier row.
STORED_RUN_LOG = _schema(
    run_id=BIGINT,
    ran_at=TIME,
    rows_complaints=BIGINT,
    rows_weather=BIGINT,
    attempt_ids=ArrayType(BIGINT),
    last_ingest_id=BIGINT,
)

INPUT_TABLES = {
    "raw_complaints": RAW_COMPLAINTS,
    "raw_weather": RAW_WEATHER,
    "run_log": RUN_LOG,
    "stations": STATIONS,
    "complaint_pages": COMPLAINT_PAGES,
    "weather_responses": WEATHER_RESPONSES,
    "weather_backfills": WEATHER_BACKFILLS,
    "station_sites": STATION_SITES,
}
