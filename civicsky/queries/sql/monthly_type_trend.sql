-- uses: stage_complaints
WITH months AS (
    SELECT date_trunc('month', complaint_date)::DATE AS month_start, complaint_type, count(*) AS complaints
    FROM stage_complaints GROUP BY ALL
)
SELECT
    m.*,
    coalesce(p.complaints, 0) AS previous_complaints,
    m.complaints / p.complaints - 1 AS growth,
    (rank() OVER (PARTITION BY m.month_start ORDER BY m.complaints DESC))::INT AS type_rank
FROM months AS m
LEFT JOIN months AS p
    ON p.month_start = m.month_start - INTERVAL 1 MONTH AND p.complaint_type IS NOT DISTINCT FROM m.complaint_type
