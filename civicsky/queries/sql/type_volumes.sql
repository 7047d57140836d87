-- uses: build_mart
-- Every type of a borough on every day on which that borough has complaints, with volume 0 if absent.
SELECT days.*, complaint_type, coalesce(complaint_count, 0) AS volume
FROM (
    SELECT DISTINCT borough, complaint_date, temp_max_c, precipitation_mm, snowfall_mm, wind_speed_ms FROM build_mart
) AS days
JOIN (SELECT DISTINCT borough, complaint_type FROM build_mart) USING (borough)
LEFT JOIN build_mart USING (borough, complaint_date, complaint_type)
WHERE borough <> 'Unknown' AND complaint_type IS NOT NULL
