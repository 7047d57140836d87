-- uses: borough_readings
SELECT
    borough,
    obs_date,
    max(value) FILTER (datatype = 'TMAX') AS temp_max_c,
    max(value) FILTER (datatype = 'TMIN') AS temp_min_c,
    ((temp_max_c + temp_min_c) * 0.5)::DECIMAL(10, 1) AS temp_avg_c,
    max(value) FILTER (datatype = 'PRCP') AS precipitation_mm,
    max(value) FILTER (datatype = 'SNOW') AS snowfall_mm,
    max(value) FILTER (datatype = 'AWND') AS wind_speed_ms
FROM borough_readings
GROUP BY borough, obs_date
