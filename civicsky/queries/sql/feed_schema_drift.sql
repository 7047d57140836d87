-- uses: judged_pages
WITH objects AS (
    SELECT unnest(items) AS item FROM judged_pages WHERE outcome = 'ok'
), members AS (
    SELECT member_name, json_type(item, '/' || replace(replace(member_name, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT item, unnest(list_distinct(json_keys(item))) AS member_name FROM objects)
), expected AS (
    SELECT true AS listed, unnest([
        'unique_key', 'created_date', 'closed_date', 'complaint_type', 'descriptor', 'borough', 'incident_zip',
        'latitude', 'longitude', 'agency', 'status'
    ]) AS member_name
)
SELECT
    member_name,
    count(listed) > 0 AS in_schema,
    (SELECT count(*) FROM objects) - count(kind) AS missing,
    count(*) FILTER (kind = 'NULL') AS null_values,
    count(*) FILTER (kind = 'VARCHAR') AS string_values,
    count(*) FILTER (kind NOT IN ('NULL', 'VARCHAR')) AS other_values
FROM members FULL JOIN expected USING (member_name)
GROUP BY member_name
