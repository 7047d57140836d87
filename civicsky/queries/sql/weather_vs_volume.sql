-- uses: complaints_with_weather
SELECT
    complaint_date, borough, count(*) AS complaints,
    temp_max_c, temp_avg_c, precipitation_mm, temp_category, precip_category
FROM complaints_with_weather
GROUP BY ALL
