-- uses: weather_vs_volume
SELECT
    v.borough,
    lag_days,
    count(precipitation_mm) AS pairs,
    avg(complaints) FILTER (precipitation_mm > 5) AS avg_after_rain,
    avg(complaints) FILTER (precipitation_mm <= 0) AS avg_after_dry,
    nullif(corr(complaints, precipitation_mm), 'NaN') AS correlation
FROM (SELECT borough, complaint_date, complaints, unnest([0, 1, 2, 3]) AS lag_days FROM weather_vs_volume) AS v
LEFT JOIN stage_weather_daily AS w ON w.borough = v.borough AND w.obs_date = v.complaint_date - lag_days
WHERE v.borough <> 'Unknown'
GROUP BY ALL
