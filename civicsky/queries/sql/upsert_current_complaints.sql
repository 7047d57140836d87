-- uses: complaints_after_load
SELECT
    unique_key, ingested_at, created_date, closed_date, complaint_type, descriptor, borough, incident_zip,
    latitude, longitude, agency, status,
    CASE
        WHEN bool_and(loaded) OVER (PARTITION BY unique_key) THEN 'inserted'
        WHEN loaded THEN 'updated'
        ELSE 'kept'
    END AS action
FROM complaints_after_load
WHERE unique_key IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY unique_key ORDER BY ingested_at DESC NULLS FIRST, ingest_id DESC)
