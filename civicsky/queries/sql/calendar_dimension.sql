-- uses: calendar_counts
SELECT
    complaint_date AS calendar_date,
    date_trunc('week', complaint_date)::DATE AS week_start,
    date_trunc('month', complaint_date)::DATE AS month_start,
    dayname(complaint_date) AS weekday,
    isodow(complaint_date)::INT AS weekday_no,
    weekday IN ('Saturday', 'Sunday') AS is_weekend,
    complaints IS NOT NULL AS has_complaints
FROM calendar_counts
