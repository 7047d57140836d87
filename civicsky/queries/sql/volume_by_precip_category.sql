-- uses: complaints_with_weather
SELECT
    precip_category,
    count(*) AS complaints,
    count(DISTINCT (complaint_date, borough)) AS borough_days,
    complaints / borough_days AS per_borough_day,
    count(*) - count(precipitation_mm) AS without_reading
FROM complaints_with_weather
GROUP BY precip_category
