-- uses: complaint_rows=backfilled_complaints weather_rows=backfilled_weather build_mart
SELECT * FROM build_mart
