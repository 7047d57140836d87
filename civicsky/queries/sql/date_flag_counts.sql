-- uses: stream_load_complaints
SELECT
    ingested_at::DATE AS fetch_date,
    count(*) AS records,
    count(*) FILTER (quality_flag = 'FUTURE_DATE') AS future_dates,
    count(*) FILTER (quality_flag = 'UNPARSEABLE_DATE') AS unparseable_dates,
    count(*) FILTER (created_date IS NULL OR created_date = '') AS missing_dates
FROM stream_load_complaints
GROUP BY ALL
