-- uses: page_records
SELECT * EXCLUDE (attempt_id, filed_at) FROM page_records
WHERE filed_at IS NULL OR filed_at > ingested_at::DATE - 90
