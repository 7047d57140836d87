WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY unique_key ORDER BY ingested_at DESC NULLS FIRST) AS place
    FROM raw_complaints WHERE unique_key IS NOT NULL
), per_key AS (
    SELECT
        count(*) AS deliveries,
        count(DISTINCT [
            created_date, closed_date, complaint_type, descriptor, borough, incident_zip, latitude, longitude,
            agency, status
        ]) AS contents,
        count(*) FILTER (place = 1) AS leaders
    FROM ranked GROUP BY unique_key
)
SELECT
    deliveries,
    count(*) AS key_count,
    count(*) FILTER (contents > 1) AS changed_keys,
    count(*) FILTER (leaders > 1) AS tied_keys
FROM per_key
GROUP BY deliveries
