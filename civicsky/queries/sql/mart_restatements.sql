-- uses: judged_complaints
WITH versions AS (
    SELECT
        *,
        age = min(age) FILTER (ingested_at < TIMESTAMP '2025-03-01') OVER (PARTITION BY unique_key) AS was_newest
    FROM judged_complaints WHERE unique_key IS NOT NULL
)
SELECT
    created_at::DATE AS complaint_date,
    clean_borough AS borough,
    clean_type AS complaint_type,
    count(*) FILTER (was_newest) AS count_then,
    count(*) FILTER (age = 1) AS count_now,
    count_now - count_then AS difference
FROM versions
WHERE created_at >= TIMESTAMP '2024-08-01' AND created_at < TIMESTAMP '2025-03-01'
GROUP BY complaint_date, clean_borough, clean_type
HAVING difference <> 0
