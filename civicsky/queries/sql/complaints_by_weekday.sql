-- uses: stage_complaints
SELECT
    borough,
    dayname(complaint_date) AS weekday,
    isodow(complaint_date)::INT AS weekday_no,
    count(*) AS complaints,
    count(DISTINCT complaint_date) AS active_days,
    complaints / active_days AS daily_average,
    rank() OVER (PARTITION BY borough ORDER BY count(*) DESC) = 1 AS busiest
FROM stage_complaints
GROUP BY borough, weekday, weekday_no
