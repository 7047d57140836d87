-- uses: weather_rows=weather_after_load dated_readings
SELECT station_id, obs_date, datatype, value, ingested_at
FROM dated_readings
WHERE station_id IS NOT NULL AND datatype IS NOT NULL AND value IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id, obs_date, datatype ORDER BY ingested_at DESC NULLS FIRST, ingest_id DESC
)
