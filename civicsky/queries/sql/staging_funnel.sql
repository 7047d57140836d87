-- uses: judged_complaints
SELECT
    ingested_at::DATE AS load_date,
    count(*) AS raw_rows,
    count(*) FILTER (reason = 'no_key') AS no_key,
    count(*) FILTER (reason = 'superseded') AS superseded,
    count(*) FILTER (reason = 'bad_date') AS bad_date,
    count(*) FILTER (reason = 'out_of_scope') AS out_of_scope,
    count(*) FILTER (reason IS NULL) AS clean_rows
FROM judged_complaints
GROUP BY ALL
