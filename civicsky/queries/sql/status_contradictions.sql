-- uses: judged_complaints
WITH deliveries AS (
    SELECT
        *,
        lower(nullif(trim(status, ' '), '')) = 'closed' AS says_closed,
        bool_or(says_closed) OVER (PARTITION BY unique_key) AS was_closed
    FROM judged_complaints
)
SELECT
    agency,
    count(*) AS complaints,
    count(*) - count(says_closed) AS no_status,
    count(*) FILTER (says_closed AND closed_at IS NULL) AS closed_without_time,
    count(closed_at) FILTER (NOT says_closed) AS open_with_time,
    count(*) FILTER (was_closed AND NOT says_closed) AS reopened
FROM deliveries
WHERE reason IS NULL
GROUP BY agency
