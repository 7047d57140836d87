-- uses: stage_complaints stage_weather_daily
WITH days AS (
    SELECT
        *,
        if(temp_max_c >= 32, 'heat', 'cold') AS kind,
        obs_date - (row_number() OVER (PARTITION BY borough, temp_max_c >= 32 ORDER BY obs_date))::INT AS stretch
    FROM stage_weather_daily
    WHERE obs_date >= DATE '2024-08-01' AND (temp_max_c >= 32 OR temp_max_c < 5)
), spells AS (
    SELECT
        borough, min(obs_date) AS start_date, max(obs_date) AS end_date, kind, count(*)::INT AS spell_days,
        if(kind = 'heat', max(temp_max_c), min(temp_max_c)) AS peak_temp_c
    FROM days GROUP BY borough, kind, stretch HAVING spell_days >= 3
)
SELECT spells.*, count(unique_key) AS complaints, count(unique_key) / any_value(spell_days) AS daily_average
FROM spells
LEFT JOIN stage_complaints AS c ON c.borough = spells.borough AND c.complaint_date BETWEEN start_date AND end_date
GROUP BY ALL
