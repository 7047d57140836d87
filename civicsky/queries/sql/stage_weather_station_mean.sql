-- uses: borough_readings
SELECT
    borough,
    obs_date,
    avg(value) FILTER (datatype = 'TMAX') AS temp_max_c,
    avg(value) FILTER (datatype = 'TMIN') AS temp_min_c,
    avg(value) FILTER (datatype = 'PRCP') AS precipitation_mm,
    avg(value) FILTER (datatype = 'SNOW') AS snowfall_mm,
    avg(value) FILTER (datatype = 'AWND') AS wind_speed_ms
FROM (
    SELECT * FROM borough_readings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY borough, obs_date, datatype, station_id
        ORDER BY value IS NULL, ingested_at DESC NULLS FIRST, ingest_id DESC
    )
)
GROUP BY borough, obs_date
