-- uses: complaints_with_weather
SELECT
    coalesce(c.borough, 'All') AS borough,
    coalesce(c.temp_category, 'All') AS temp_category,
    coalesce(c.precip_category, 'All') AS precip_category,
    count(*) AS complaints,
    count(DISTINCT complaint_type) AS complaint_types,
    count(DISTINCT complaint_date) AS active_days,
    avg(resolution_hours) AS avg_resolution_hrs
FROM complaints_with_weather AS c
GROUP BY CUBE (c.borough, c.temp_category, c.precip_category)
HAVING complaints > 0
