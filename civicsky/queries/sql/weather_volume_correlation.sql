-- uses: weather_vs_volume
SELECT
    borough,
    count(temp_max_c) AS temp_days,
    nullif(corr(complaints, temp_max_c), 'NaN') AS temp_corr,
    count(precipitation_mm) AS precip_days,
    nullif(corr(complaints, precipitation_mm), 'NaN') AS precip_corr
FROM weather_vs_volume
GROUP BY borough
