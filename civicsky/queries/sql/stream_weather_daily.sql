-- uses: stage_weather_daily
SELECT * FROM stage_weather_daily
