-- uses: page_records covered_positions
SELECT
    attempt_id,
    pages,
    pages - good_pages AS failed_pages,
    good_pages - offsets AS pages_landed_again,
    coalesce(n, 0) AS records,
    coalesce(n - keyed, 0) AS keyless_records,
    coalesce(keyed - named, 0) AS placeholder_records,
    coalesce(named - complaints, 0) AS repeated_records,
    coalesce(skipped, 0) AS skipped_positions
FROM (
    SELECT
        attempt_id,
        count(*) AS pages,
        count(*) FILTER (outcome IN ('ok', 'empty')) AS good_pages,
        count(DISTINCT page_offset) FILTER (outcome IN ('ok', 'empty')) AS offsets
    FROM judged_pages GROUP BY attempt_id
)
LEFT JOIN (
    SELECT
        attempt_id,
        count(*) AS n,
        count(unique_key) AS keyed,
        count(*) FILTER (unique_key NOT IN ('', 'N/A')) AS named,
        count(DISTINCT unique_key) FILTER (unique_key NOT IN ('', 'N/A')) AS complaints
    FROM page_records GROUP BY attempt_id
) USING (attempt_id)
LEFT JOIN (
    SELECT attempt_id, max(position) + 1 - count(*) AS skipped FROM covered_positions WHERE position >= 0 GROUP BY attempt_id
) USING (attempt_id)
