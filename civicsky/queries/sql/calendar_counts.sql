-- uses: daily_counts
SELECT complaint_date, complaints
FROM (
    SELECT unnest(generate_series(min(complaint_date), max(complaint_date), INTERVAL 1 DAY))::DATE AS complaint_date
    FROM daily_counts
)
LEFT JOIN daily_counts USING (complaint_date)
