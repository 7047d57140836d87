-- uses: build_mart
SELECT
    complaint_date, borough, complaint_type, complaint_count, history / 28 AS baseline,
    temp_max_c, precipitation_mm, snowfall_mm
FROM (
    SELECT
        *,
        sum(complaint_count) OVER (
            PARTITION BY borough, complaint_type ORDER BY complaint_date RANGE INTERVAL 28 DAY PRECEDING
        ) - complaint_count AS history
    FROM build_mart
)
WHERE complaint_date >= DATE '2024-08-29' AND complaint_count >= 3 AND complaint_count * 28 > history * 3
