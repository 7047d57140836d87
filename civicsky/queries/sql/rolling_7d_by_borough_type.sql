-- uses: stage_complaints
SELECT
    complaint_date, borough, complaint_type,
    count(*) AS complaints,
    avg(count(*)) OVER (
        PARTITION BY borough, complaint_type ORDER BY complaint_date RANGE INTERVAL 6 DAY PRECEDING
    ) AS avg_7d
FROM stage_complaints
GROUP BY complaint_date, borough, complaint_type
