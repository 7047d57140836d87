-- uses: calendar_counts
SELECT
    complaint_date,
    coalesce(complaints, 0) AS complaints,
    (sum(complaints) OVER (ORDER BY complaint_date))::BIGINT AS running_total
FROM calendar_counts
