-- uses: complaints_with_weather
SELECT
    complaint_type,
    temp_category,
    count(*) AS complaints,
    count(*) / sum(count(*)) OVER (PARTITION BY temp_category) AS share,
    share * sum(count(*)) OVER () / sum(count(*)) OVER (PARTITION BY complaint_type) AS lift
FROM complaints_with_weather
GROUP BY complaint_type, temp_category
