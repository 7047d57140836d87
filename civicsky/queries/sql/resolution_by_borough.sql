-- uses: stage_complaints
SELECT borough, count(*) AS complaints, count(resolution_hours) AS resolved, avg(resolution_hours) AS avg_resolution_hrs
FROM stage_complaints
GROUP BY borough
