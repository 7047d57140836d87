-- uses: stream_load_complaints
SELECT *, false AS loaded FROM raw_complaints
UNION ALL BY NAME
SELECT
    *,
    true AS loaded,
    (SELECT coalesce(max(ingest_id), 0) FROM raw_complaints)
        + row_number() OVER (ORDER BY page_id, position) AS ingest_id
FROM stream_load_complaints
