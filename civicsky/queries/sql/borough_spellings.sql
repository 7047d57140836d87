-- uses: judged_complaints
SELECT *, raw_rows / sum(raw_rows) OVER (PARTITION BY borough) AS share
FROM (SELECT borough AS raw_borough, clean_borough AS borough, count(*) AS raw_rows FROM judged_complaints GROUP BY ALL)
