-- uses: complaints_with_weather infer_unknown_borough fill_weather_gaps
SELECT
    date_trunc('month', complaint_date)::DATE AS month_start,
    count(*) AS complaints,
    count(c.temp_max_c) AS matched,
    count(inferred_borough) FILTER (NOT filled) AS by_inferred_borough,
    count(*) FILTER (filled) AS by_interpolation,
    complaints - count(filled) AS still_unmatched,
    ((2000 * matched + complaints) // (2 * complaints) * 0.1)::DECIMAL(4, 1) AS pct_before,
    ((2000 * count(filled) + complaints) // (2 * complaints) * 0.1)::DECIMAL(4, 1) AS pct_after
FROM complaints_with_weather AS c
LEFT JOIN infer_unknown_borough USING (unique_key)
LEFT JOIN fill_weather_gaps AS w ON w.borough = coalesce(inferred_borough, c.borough) AND obs_date = complaint_date
GROUP BY month_start
