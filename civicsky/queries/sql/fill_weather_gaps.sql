-- uses: stage_weather_daily
WITH known AS (
    SELECT borough, obs_date, temp_max_c::DOUBLE AS high FROM stage_weather_daily WHERE temp_max_c IS NOT NULL
), days AS (
    SELECT borough, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS day
    FROM known GROUP BY borough
)
SELECT
    days.borough,
    day AS obs_date,
    a.high + (b.high - a.high) * (day - a.obs_date) / greatest(b.obs_date - a.obs_date, 1) AS temp_max_c,
    day <> a.obs_date AS filled
FROM days
ASOF JOIN known AS a ON a.borough = days.borough AND a.obs_date <= day
ASOF JOIN known AS b ON b.borough = days.borough AND b.obs_date >= day
