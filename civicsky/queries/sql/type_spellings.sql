-- uses: judged_complaints
SELECT
    clean_type AS complaint_type,
    sum(n)::BIGINT AS raw_rows,
    count(*) AS spellings,
    first(spelling ORDER BY n DESC, spelling) AS top_spelling,
    max(n) AS top_spelling_rows
FROM (SELECT clean_type, complaint_type AS spelling, count(*) AS n FROM judged_complaints GROUP BY ALL)
WHERE spelling IS NOT NULL
GROUP BY clean_type
