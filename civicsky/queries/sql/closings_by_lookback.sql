-- uses: stage_complaints
SELECT DISTINCT
    lookback_days,
    count(*) OVER so_far AS closings_seen,
    cume_dist() OVER so_far AS share_seen,
    avg(resolution_hours) OVER so_far AS avg_resolution_hrs
FROM (
    SELECT (closed_at::DATE - complaint_date + 1)::INT AS lookback_days, resolution_hours
    FROM stage_complaints WHERE resolution_hours IS NOT NULL
)
WINDOW so_far AS (ORDER BY lookback_days)
