-- uses: judged_pages judged_responses
SELECT
    source, fetched_at::DATE AS fetch_date, outcome,
    count(*) AS responses,
    sum(if(outcome = 'ok', objects, 0))::BIGINT AS records
FROM (
    SELECT 'complaints' AS source, fetched_at, outcome, len(items) AS objects FROM judged_pages
    UNION ALL SELECT 'weather', fetched_at, outcome, objects FROM judged_responses
)
GROUP BY ALL
