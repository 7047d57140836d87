-- uses: build_mart
SELECT
    temp_category,
    sum(complaint_count)::BIGINT AS total_complaints,
    avg(complaint_count) AS mean_group_count,
    count(*)::DOUBLE AS weather_index
FROM build_mart
GROUP BY temp_category
