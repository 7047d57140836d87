-- uses: stage_complaints
WITH spans AS (
    SELECT borough, complaint_date AS opened_on, closed_at::DATE AS closed_on, count(*) AS n
    FROM stage_complaints WHERE closed_at IS NULL OR closed_at > created_at GROUP BY ALL
), days AS (
    SELECT
        borough,
        unnest(
            (SELECT generate_series(min(opened_on), max(opened_on), INTERVAL 1 DAY) FROM spans)
        )::DATE AS backlog_date
    FROM (SELECT DISTINCT borough FROM spans)
)
SELECT
    borough,
    backlog_date,
    sum(if(opened_on = backlog_date, n, 0))::BIGINT AS opened,
    sum(if(closed_on = backlog_date, n, 0))::BIGINT AS closed,
    sum(if(opened_on <= backlog_date AND (closed_on IS NULL OR closed_on > backlog_date), n, 0))::BIGINT AS backlog
FROM days JOIN spans USING (borough)
GROUP BY ALL
