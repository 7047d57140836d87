-- uses: calendar_counts
SELECT complaint_date, (count(complaints) OVER week)::INT AS days_with_data, avg(complaints) OVER week AS avg_7d
FROM calendar_counts
WINDOW week AS (ORDER BY complaint_date ROWS 6 PRECEDING)
