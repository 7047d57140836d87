SELECT
    load_date,
    coalesce(logged.n, 0) AS runs,
    coalesce(logged.complaints, 0)::BIGINT AS logged_complaints,
    coalesce(c.n, 0) AS stored_complaints,
    coalesce(logged.weather, 0)::BIGINT AS logged_weather,
    coalesce(w.n, 0) AS stored_weather,
    logged_complaints = stored_complaints AND logged_weather = stored_weather AS balanced
FROM (
    SELECT ran_at::DATE AS load_date, count(*) AS n, sum(rows_complaints) AS complaints, sum(rows_weather) AS weather
    FROM run_log GROUP BY ALL
) AS logged
FULL JOIN (SELECT ingested_at::DATE AS load_date, count(*) AS n FROM raw_complaints GROUP BY ALL) AS c USING (load_date)
FULL JOIN (SELECT ingested_at::DATE AS load_date, count(*) AS n FROM raw_weather GROUP BY ALL) AS w USING (load_date)
WHERE load_date IS NOT NULL
