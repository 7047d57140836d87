WITH answers AS (
    SELECT
        source, response_id, fetched_at, stations.station_id, borough,
        CASE WHEN json_valid(body) THEN json_extract(body, '$.metadata.resultset.count')::VARCHAR END AS count_text,
        CASE WHEN json_valid(body) THEN [x FOR x IN json_extract(body, '$.results[*]') IF json_type(x) = 'OBJECT'] END AS results
    FROM (
        SELECT 'weather_responses' AS source, * FROM weather_responses
        UNION ALL BY NAME
        SELECT 'weather_backfills' AS source, * FROM weather_backfills
    ) AS landed
    JOIN stations ON stations.station_id = regexp_replace(landed.station_id, '^GHCND:', '')
    WHERE http_status = 200
)
SELECT
    * EXCLUDE (count_text, results),
    try_cast(regexp_extract(count_text, '^-?\d+$') AS BIGINT) AS announced,
    len(results) AS received,
    announced - received AS missing,
    received >= 1000 AS at_cap,
    list_max([try_cast(regexp_extract(x ->> 'date', '^\d{4}-\d\d-\d\d') AS DATE) FOR x IN results]) AS last_date
FROM answers
WHERE announced > received
