-- uses: weather_vs_volume
SELECT
    complaint_date, borough, temp_category, complaints,
    avg(complaints) OVER (PARTITION BY temp_category) AS category_mean,
    complaints / category_mean AS adjusted_index
FROM weather_vs_volume
