-- uses: stage_complaints
SELECT unique_key, created_at, (place // 50000)::INT AS page_no, (place % 50000)::INT AS position
FROM (
    SELECT *, row_number() OVER (ORDER BY created_at DESC, unique_key) - 1 AS place
    FROM stage_complaints WHERE created_at > TIMESTAMP '2025-04-02'
)
