WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY unique_key ORDER BY ingested_at, ingest_id) AS place,
        row_number() OVER (PARTITION BY unique_key, status, closed_date ORDER BY ingested_at, ingest_id) AS state_place
    FROM raw_complaints WHERE unique_key IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT
    unique_key,
    (row_number() OVER in_order)::INT AS version,
    status,
    closed_date,
    min(ingested_at) AS valid_from,
    lead(min(ingested_at)) OVER in_order AS valid_to,
    count(*) AS deliveries
FROM numbered
GROUP BY unique_key, status, closed_date, place - state_place
WINDOW in_order AS (PARTITION BY unique_key ORDER BY min(place))
