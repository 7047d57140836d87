-- uses: page_records response_records failed_attempts
-- What a daily run returns, less the run ids, which it is free to choose.
SELECT
    attempt_id,
    failed_at IS NULL AS succeeded,
    if(failed_at IS NULL, ended_at, NULL) AS ran_at,
    (
        SELECT count(*) FROM page_records AS r
        WHERE r.attempt_id = attempts.attempt_id
            AND (failed_at IS NULL OR page_id < failed_at)
            AND (filed_at IS NULL OR filed_at > ingested_at::DATE - 2)
    )::INT AS rows_complaints,
    (
        SELECT count(*) FROM response_records AS r
        WHERE r.attempt_id = attempts.attempt_id AND failed_at IS NULL AND age BETWEEN 0 AND 5
    )::INT AS rows_weather
FROM (
    SELECT attempt_id, max(fetched_at) AS ended_at
    FROM (SELECT attempt_id, fetched_at FROM complaint_pages UNION SELECT attempt_id, fetched_at FROM weather_responses)
    GROUP BY attempt_id
) AS attempts
LEFT JOIN failed_attempts USING (attempt_id)
