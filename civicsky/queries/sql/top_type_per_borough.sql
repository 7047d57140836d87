-- uses: stage_complaints
SELECT borough, complaint_type, count(*) AS complaints, count(*) / sum(count(*)) OVER (PARTITION BY borough) AS share
FROM stage_complaints
GROUP BY borough, complaint_type
QUALIFY 1 = row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, complaint_type NULLS LAST)
