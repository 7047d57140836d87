-- uses: stage_complaints
SELECT
    zip_code,
    (row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, complaint_type NULLS LAST))::INT AS type_rank,
    complaint_type,
    count(*) AS complaints,
    count(*) / sum(count(*)) OVER (PARTITION BY zip_code) AS share
FROM stage_complaints
WHERE zip_code IS NOT NULL
GROUP BY zip_code, complaint_type
QUALIFY type_rank <= 3
