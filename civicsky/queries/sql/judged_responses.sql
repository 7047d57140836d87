SELECT
    response_id, attempt_id, fetched_at, stations.station_id, stations.borough AS station_name,
    CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body) = 'OBJECT' THEN json_extract(body, '$.results[*]') END
    END AS items,
    len([x FOR x IN items IF json_type(x) = 'OBJECT']) AS objects,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN station_name IS NULL THEN 'unlisted_station'
        WHEN items IS NULL THEN 'malformed'
        WHEN objects = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome
FROM weather_responses
LEFT JOIN stations ON stations.station_id = regexp_replace(weather_responses.station_id, '^GHCND:', '')
