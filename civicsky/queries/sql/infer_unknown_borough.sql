-- uses: stage_complaints
SELECT unique_key, zip_code, inferred_borough, coalesce(votes, 0) AS support, votes / voters AS confidence
FROM stage_complaints
LEFT JOIN (
    SELECT
        zip_code,
        borough AS inferred_borough,
        count(*) AS votes,
        sum(count(*)) OVER (PARTITION BY zip_code) AS voters
    FROM stage_complaints
    WHERE borough <> 'Unknown'
    GROUP BY zip_code, borough
    QUALIFY 1 = row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, borough)
) USING (zip_code)
WHERE borough = 'Unknown'
