-- uses: complaints_with_weather
SELECT
    temp_category,
    count(*) AS complaints,
    count(DISTINCT (complaint_date, borough)) AS borough_days,
    complaints / borough_days AS per_borough_day,
    count(*) - count(temp_max_c) AS without_reading
FROM complaints_with_weather
GROUP BY temp_category
