-- uses: daily_counts
SELECT
    coalesce(sum(complaints), 0)::BIGINT AS total_complaints,
    min(complaint_date) AS first_date,
    max(complaint_date) AS last_date,
    count(*) AS active_days,
    avg(complaints) AS daily_average,
    first(complaint_date ORDER BY complaints DESC, complaint_date) AS busiest_date,
    max(complaints) AS busiest_count
FROM daily_counts
