-- uses: page_records failed_attempts
SELECT *, row_number() OVER (ORDER BY page_id, position) AS ingest_id
FROM page_records LEFT JOIN failed_attempts USING (attempt_id)
WHERE (failed_at IS NULL OR page_id < failed_at) AND (filed_at IS NULL OR filed_at > ingested_at::DATE - 90)
