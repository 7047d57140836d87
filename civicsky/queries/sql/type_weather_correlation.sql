-- uses: type_volumes
SELECT borough, complaint_type, metric, count(reading) AS day_count, nullif(corr(volume, reading), 'NaN') AS correlation
FROM type_volumes
UNPIVOT INCLUDE NULLS (reading FOR metric IN (temp_max_c, precipitation_mm, snowfall_mm, wind_speed_ms))
GROUP BY ALL
