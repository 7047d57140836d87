-- uses: judged_complaints
SELECT ingest_id, unique_key, created_date, reason, if(reason = 'superseded', newest_id, NULL) AS superseded_by
FROM judged_complaints
WHERE reason IS NOT NULL
