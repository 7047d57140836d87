-- uses: judged_responses
-- The readings of all good responses, before any lookback; one without a real day has age 0.
SELECT
    attempt_id, response_id, position, fetched_at AS ingested_at, station_id, station_name,
    coalesce(left(item ->> 'date', 10), '') AS date,
    item ->> 'datatype' AS datatype,
    try_cast(json_extract(item, '$.value')::VARCHAR AS DECIMAL(10, 1)) AS value,
    item ->> 'attributes' AS attributes,
    coalesce(
        fetched_at::DATE
        - CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001' THEN try_cast(date AS DATE) END,
        0
    ) AS age
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS position
    FROM judged_responses WHERE outcome = 'ok'
)
WHERE json_type(item) = 'OBJECT'
