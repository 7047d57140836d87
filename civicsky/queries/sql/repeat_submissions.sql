-- uses: stage_complaints
WITH marked AS (
    SELECT *, created_at - INTERVAL 60 MINUTE > lag(created_at) OVER at_spot AS after_pause
    FROM stage_complaints WHERE complaint_type IS NOT NULL AND lat IS NOT NULL
    WINDOW at_spot AS (PARTITION BY complaint_type, lat, lon ORDER BY created_at, unique_key)
), chained AS (
    SELECT
        *,
        count(*) FILTER (after_pause)
            OVER (PARTITION BY complaint_type, lat, lon ORDER BY created_at, unique_key) AS chain
    FROM marked
)
SELECT
    first(unique_key ORDER BY created_at, unique_key) AS first_key,
    complaint_type, lat, lon,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    count(*) AS complaints
FROM chained
GROUP BY complaint_type, lat, lon, chain
HAVING complaints > 1
