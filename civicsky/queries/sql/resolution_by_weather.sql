-- uses: complaints_with_weather
SELECT
    complaint_type,
    precip_category,
    count(*) AS resolved,
    avg(resolution_hours) AS avg_resolution_hrs,
    avg(resolution_hours / usual) AS slowdown
FROM (
    SELECT *, avg(resolution_hours) OVER (PARTITION BY complaint_type) AS usual
    FROM complaints_with_weather WHERE resolution_hours IS NOT NULL AND precipitation_mm IS NOT NULL
)
GROUP BY ALL
