-- uses: weather_rows
SELECT
    *,
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001' THEN try_cast(date AS DATE) END AS obs_date
FROM weather_rows
WHERE obs_date IS NOT NULL
