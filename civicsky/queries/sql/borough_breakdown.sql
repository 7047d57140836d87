-- uses: stage_complaints
SELECT
    borough,
    count(*) AS complaints,
    count(*) / sum(count(*)) OVER () AS share,
    (rank() OVER (ORDER BY count(*) DESC))::INT AS borough_rank
FROM stage_complaints
GROUP BY borough
