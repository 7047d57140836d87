-- uses: complaints_with_weather
SELECT
    complaint_type,
    count(*) AS complaints,
    count(DISTINCT complaint_date) AS active_days,
    count(*) / sum(count(*)) OVER () AS share
FROM complaints_with_weather
WHERE borough = 'Brooklyn' AND temp_category = 'Cool (5–18°C)' AND precip_category = 'Dry'
GROUP BY complaint_type
