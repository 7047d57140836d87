-- uses: dated_readings
SELECT
    station_id,
    datatype,
    count(*) AS readings,
    sum(len(sent))::BIGINT AS deliveries,
    count(*) FILTER (list_unique(sent) > 1) AS revised,
    count(*) FILTER (sent[-1] < list_max(sent)) AS lowered,
    avg(delay) AS mean_lag_days,
    max(delay)::INT AS max_lag_days
FROM (
    SELECT
        station_id, datatype,
        list(value ORDER BY ingested_at, ingest_id) AS sent,
        min(ingested_at)::DATE - obs_date AS delay
    FROM dated_readings
    WHERE station_id IS NOT NULL AND datatype IS NOT NULL AND value IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY station_id, datatype, obs_date
)
GROUP BY station_id, datatype
