SELECT
    unique_key, ingest_id, ingested_at, created_date, closed_date, status,
    count(*) OVER (PARTITION BY unique_key) AS deliveries
FROM raw_complaints
WHERE unique_key IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY unique_key ORDER BY ingested_at DESC NULLS FIRST, ingest_id DESC)
