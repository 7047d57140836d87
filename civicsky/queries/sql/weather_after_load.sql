-- uses: stream_load_weather
SELECT *, false AS loaded FROM raw_weather
UNION ALL BY NAME
SELECT
    *,
    true AS loaded,
    (SELECT coalesce(max(ingest_id), 0) FROM raw_weather)
        + row_number() OVER (ORDER BY response_id, position) AS ingest_id
FROM stream_load_weather
