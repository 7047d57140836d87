-- uses: stage_complaints stage_weather_daily
-- The buckets, each with its lower edge in °C or millimetres. A reading takes the highest one it reaches.
WITH temperature_buckets (edge, label) AS (
    VALUES (32, 'Extreme Heat (32°C+)'), (27, 'Hot (27–32°C)'), (18, 'Warm (18–27°C)'), (5, 'Cool (5–18°C)')
), precipitation_buckets (edge, label) AS (
    VALUES (25, 'Heavy Rain'), (5, 'Moderate Rain'), (0, 'Light Rain')
)
SELECT
    c.*,
    w.* EXCLUDE (borough, obs_date),
    coalesce(
        (SELECT arg_max(label, edge) FROM temperature_buckets WHERE temp_max_c >= edge), 'Cold (below 5°C)'
    ) AS temp_category,
    coalesce(
        (SELECT arg_max(label, edge) FROM precipitation_buckets WHERE precipitation_mm > edge), 'Dry'
    ) AS precip_category
FROM stage_complaints AS c
LEFT JOIN stage_weather_daily AS w ON w.borough = c.borough AND w.obs_date = c.complaint_date
