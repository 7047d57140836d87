-- uses: judged_pages
-- The sanitised objects of all good pages, before any lookback.
WITH objects AS (
    SELECT
        attempt_id, page_id, fetched_at,
        unnest(items) AS item,
        (generate_subscripts(items, 1) - 1)::INT AS position
    FROM judged_pages WHERE outcome = 'ok'
), members AS (
    SELECT
        * EXCLUDE (item),
        item ->> 'unique_key' AS unique_key,
        item ->> 'created_date' AS created_date,
        item ->> 'closed_date' AS closed_date,
        item ->> 'complaint_type' AS complaint_type,
        item ->> 'descriptor' AS descriptor,
        item ->> 'borough' AS borough,
        item ->> 'incident_zip' AS incident_zip,
        item ->> 'latitude' AS latitude,
        item ->> 'longitude' AS longitude,
        item ->> 'agency' AS agency,
        item ->> 'status' AS status
    FROM objects
), stripped AS (
    SELECT
        attempt_id, page_id, position, fetched_at AS ingested_at,
        regexp_replace(
            COLUMNS(* EXCLUDE (attempt_id, page_id, position, fetched_at)),
            '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g'
        )
    FROM members
)
SELECT
    * REPLACE (
        left(complaint_type, 500) AS complaint_type,
        left(descriptor, 500) AS descriptor,
        left(borough, 500) AS borough,
        left(incident_zip, 500) AS incident_zip,
        left(agency, 500) AS agency,
        left(status, 500) AS status
    ),
    CASE WHEN regexp_full_match(created_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?')
        AND created_date >= '0001' THEN try_cast(created_date AS TIMESTAMP) END AS filed_at,
    CASE
        WHEN filed_at > ingested_at + INTERVAL 24 HOUR THEN 'FUTURE_DATE'
        WHEN filed_at IS NULL AND created_date <> '' THEN 'UNPARSEABLE_DATE'
    END AS quality_flag
FROM stripped
