-- uses: stage_complaints
SELECT
    complaint_type,
    count(*) FILTER (borough = 'Manhattan') AS manhattan,
    count(*) FILTER (borough = 'Bronx') AS bronx,
    count(*) FILTER (borough = 'Brooklyn') AS brooklyn,
    count(*) FILTER (borough = 'Queens') AS queens,
    count(*) FILTER (borough = 'Staten Island') AS staten_island,
    count(*) AS total
FROM stage_complaints
WHERE borough <> 'Unknown'
GROUP BY complaint_type
