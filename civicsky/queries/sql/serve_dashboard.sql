-- uses: complaints_with_weather
WITH slices AS (
    SELECT
        if(unset & 1 > 0, 'All', c.borough) AS borough,
        if(unset & 2 > 0, 'All', c.temp_category) AS temp_category,
        if(unset & 4 > 0, 'All', c.precip_category) AS precip_category,
        complaint_date, resolution_hours,
        unnest(['trend', 'weekday', 'resolution']) AS visual,
        unnest([complaint_date::VARCHAR, dayname(complaint_date), c.borough]) AS label
    FROM (SELECT *, unnest(range(8)) AS unset FROM complaints_with_weather) AS c
), calendars AS (
    SELECT
        borough, temp_category, precip_category, 'trend' AS visual,
        unnest(generate_series(min(complaint_date), max(complaint_date), INTERVAL 1 DAY))::DATE::VARCHAR AS label
    FROM slices GROUP BY borough, temp_category, precip_category
), points AS (
    SELECT
        borough, temp_category, precip_category, visual, label,
        count(complaint_date) AS complaints,
        count(resolution_hours) AS resolved,
        avg(resolution_hours) AS avg_resolution_hrs,
        complaints / nullif(count(DISTINCT complaint_date), 0) AS per_day
    FROM (FROM slices UNION ALL BY NAME FROM calendars)
    GROUP BY borough, temp_category, precip_category, visual, label
)
SELECT * EXCLUDE (per_day), if(visual = 'trend', avg(per_day) OVER last_week, per_day) AS daily_average
FROM points
WINDOW last_week AS (PARTITION BY borough, temp_category, precip_category, visual ORDER BY label ROWS 6 PRECEDING)
