-- uses: complaint_rows=complaints_after_load weather_rows=weather_after_load build_mart
SELECT * FROM build_mart
