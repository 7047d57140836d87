-- uses: complaints_with_weather
SELECT
    complaint_date, borough, complaint_type,
    count(*) AS complaint_count,
    avg(resolution_hours) AS avg_resolution_hrs,
    temp_max_c, temp_min_c, temp_avg_c, precipitation_mm, snowfall_mm, wind_speed_ms,
    temp_category, precip_category
FROM complaints_with_weather
GROUP BY ALL
