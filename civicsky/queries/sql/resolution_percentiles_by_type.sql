-- uses: stage_complaints
SELECT
    complaint_type,
    count(*) AS resolved,
    quantile_cont(resolution_hours, 0.5) AS p50_hours,
    quantile_cont(resolution_hours, 0.9) AS p90_hours,
    quantile_cont(resolution_hours, 0.99) AS p99_hours,
    max(resolution_hours) AS max_hours
FROM stage_complaints
WHERE resolution_hours IS NOT NULL
GROUP BY complaint_type
