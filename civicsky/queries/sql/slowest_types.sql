-- uses: stage_complaints
SELECT
    complaint_type,
    count(*) AS resolved,
    avg(resolution_hours) AS avg_resolution_hrs,
    (row_number() OVER (ORDER BY avg(resolution_hours) DESC, complaint_type NULLS LAST))::INT AS type_rank
FROM stage_complaints
WHERE resolution_hours IS NOT NULL
GROUP BY complaint_type
QUALIFY type_rank <= 10
