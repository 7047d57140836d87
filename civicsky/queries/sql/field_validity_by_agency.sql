-- uses: judged_complaints
SELECT
    agency,
    count(*) AS complaints,
    count(*) FILTER (clean_borough = 'Unknown') AS unknown_borough,
    count(*) - count(incident_zip) AS missing_zip,
    count(incident_zip) - count(zip_code) AS bad_zip,
    count(*) - count(latitude || longitude) AS missing_point,
    count(latitude || longitude) FILTER (NOT has_point) AS bad_point,
    count(closed_date) - count(closed_at) AS bad_closed_date,
    count(*) FILTER (closed_at < created_at) AS closed_before_created,
    count(*) FILTER (closed_at = created_at) AS closed_when_created
FROM judged_complaints
WHERE reason IS NULL
GROUP BY agency
