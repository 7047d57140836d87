-- uses: complaint_rows
-- Every delivery beside its clean values; age 1 marks a key's newest.
SELECT
    *,
    row_number() OVER by_age AS age,
    first_value(ingest_id) OVER by_age AS newest_id,
    CASE WHEN regexp_full_match(created_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?')
        AND created_date >= '0001' THEN try_cast(created_date AS TIMESTAMP) END AS created_at,
    CASE WHEN regexp_full_match(closed_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?')
        AND closed_date >= '0001' THEN try_cast(closed_date AS TIMESTAMP) END AS closed_at,
    -- Borough names and their two-letter codes.
    coalesce(MAP {
        'MANHATTAN': 'Manhattan', 'MN': 'Manhattan', 'BRONX': 'Bronx', 'BX': 'Bronx',
        'BROOKLYN': 'Brooklyn', 'BK': 'Brooklyn', 'QUEENS': 'Queens', 'QN': 'Queens',
        'STATEN ISLAND': 'Staten Island', 'SI': 'Staten Island'
    }[upper(trim(borough, ' '))], 'Unknown') AS clean_borough,
    array_to_string([
        upper(piece[1]) || lower(piece[2:])
        FOR piece IN regexp_extract_all(trim(complaint_type, ' '), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+|^$')
    ], '') AS clean_type,
    nullif(regexp_extract(incident_zip, '^[0-9]{5}$'), '') AS zip_code,
    try_cast(regexp_extract(latitude, '^-?[0-9]+\.?[0-9]*$') AS DECIMAL(30, 27)) AS north,
    try_cast(regexp_extract(longitude, '^-?[0-9]+\.?[0-9]*$') AS DECIMAL(30, 27)) AS east,
    coalesce(north BETWEEN 40.4 AND 41.0 AND east BETWEEN -74.3 AND -73.7, false) AS has_point,
    CASE
        WHEN unique_key IS NULL THEN 'no_key'
        WHEN age > 1 THEN 'superseded'
        WHEN created_at IS NULL THEN 'bad_date'
        WHEN created_at < TIMESTAMP '2024-08-01' THEN 'out_of_scope'
    END AS reason
FROM complaint_rows
WINDOW by_age AS (PARTITION BY unique_key ORDER BY ingested_at DESC NULLS FIRST, ingest_id DESC)
