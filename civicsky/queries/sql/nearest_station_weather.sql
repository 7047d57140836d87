-- uses: stage_complaints stage_weather_daily
WITH reports AS (
    SELECT
        station_id, obs_date,
        max(value) FILTER (datatype = 'TMAX') AS temp_max_c,
        max(value) FILTER (datatype = 'TMIN') AS temp_min_c,
        max(value) FILTER (datatype = 'PRCP') AS precipitation_mm,
        max(value) FILTER (datatype = 'SNOW') AS snowfall_mm,
        max(value) FILTER (datatype = 'AWND') AS wind_speed_ms
    FROM borough_readings SEMI JOIN stations USING (station_id)
    GROUP BY station_id, obs_date
    HAVING temp_max_c IS NOT NULL
), nearest AS (
    SELECT
        unique_key, complaint_date, borough, 'station' AS basis, station_id,
        2 * 6371 * asin(sqrt(
            sin(radians(latitude - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ^ 2
        )) AS distance_km,
        temp_max_c, temp_min_c, precipitation_mm, snowfall_mm, wind_speed_ms
    FROM stage_complaints JOIN reports ON obs_date = complaint_date JOIN station_sites USING (station_id)
    WHERE lat IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY distance_km, station_id) = 1
)
FROM nearest
UNION ALL BY NAME
SELECT
    unique_key, complaint_date, c.borough, if(obs_date IS NULL, 'none', 'borough') AS basis,
    w.* EXCLUDE (borough, obs_date, temp_avg_c)
FROM stage_complaints AS c
ANTI JOIN nearest USING (unique_key)
LEFT JOIN stage_weather_daily AS w ON w.borough = c.borough AND obs_date = complaint_date
