-- uses: build_mart
SELECT
    date_trunc('month', complaint_date)::DATE AS month_start,
    borough,
    count(*) AS mart_rows,
    count(temp_max_c) AS matched_rows,
    sum(complaint_count)::BIGINT AS complaints,
    sum(if(temp_max_c IS NULL, 0, complaint_count))::BIGINT AS matched_complaints,
    ((2000 * matched_rows + mart_rows) // (2 * mart_rows) * 0.1)::DECIMAL(4, 1) AS pct_rows,
    ((2000 * matched_complaints + complaints) // (2 * complaints) * 0.1)::DECIMAL(4, 1) AS pct_complaints
FROM build_mart
GROUP BY month_start, borough
