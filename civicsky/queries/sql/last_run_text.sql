SELECT
    strftime(max(ran_at), '%m/%d/%Y %H:%M:%S') AS last_run,
    count(*) AS runs,
    coalesce(sum(rows_complaints), 0)::BIGINT AS total_complaint_rows,
    coalesce(sum(rows_weather), 0)::BIGINT AS total_weather_rows
FROM run_log
