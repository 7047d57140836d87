-- uses: build_mart
-- Percentages are rounded half up in whole-number arithmetic.
SELECT
    count(*) AS mart_rows,
    nullif(count(temp_max_c), 0) AS rows_with_weather,
    ((2000 * rows_with_weather + mart_rows) // nullif(2 * mart_rows, 0) * 0.1)::DECIMAL(4, 1) AS pct_matched,
    coalesce(pct_matched > 95, false) AS join_rate_ok,
    count(*) FILTER (temp_max_c IS NULL AND borough <> 'Unknown') AS unexpected_unmatched,
    coalesce(sum(complaint_count), 0)::BIGINT AS clean_rows,
    (
        (2000 * sum(if(borough = 'Unknown', complaint_count, 0))::BIGINT + clean_rows)
        // nullif(2 * clean_rows, 0) * 0.1
    )::DECIMAL(4, 1) AS unknown_borough_pct,
    coalesce(unknown_borough_pct < 1, false) AS borough_rate_ok
FROM build_mart
