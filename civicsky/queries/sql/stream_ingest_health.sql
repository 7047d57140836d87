-- uses: judged_complaints
SELECT
    date_trunc('hour', ingested_at) AS hour_start,
    count(*) AS raw_rows,
    count(*) - count(unique_key) AS no_key,
    count(*) - count(created_at) AS bad_date,
    count(*) FILTER (clean_borough = 'Unknown') AS unknown_borough,
    unknown_borough * 100 >= raw_rows AS borough_alert
FROM judged_complaints
WHERE ingested_at IS NOT NULL
GROUP BY hour_start
