-- uses: covered_positions
WITH pages AS (
    SELECT
        attempt_id,
        page_offset::BIGINT + if(outcome = 'ok', len(items), 0) AS reach,
        outcome IN ('ok', 'empty') AND len(items) < 40 AS is_final
    FROM judged_pages
), ends AS (
    SELECT attempt_id, bool_or(is_final) AS ended, coalesce(min(reach) FILTER (is_final), max(reach)) AS end_offset
    FROM pages GROUP BY attempt_id
), uncovered AS (
    (SELECT attempt_id, 0 AS position FROM ends UNION SELECT attempt_id, position + 1 FROM covered_positions WHERE position >= 0)
    EXCEPT FROM covered_positions
), judged AS (
    SELECT
        *,
        greatest(end_offset, 0) - (
            SELECT count(*) FROM covered_positions AS c
            WHERE c.attempt_id = ends.attempt_id AND position >= 0 AND position < end_offset
        ) AS missing_positions,
        (SELECT min(position) FROM uncovered AS u WHERE u.attempt_id = ends.attempt_id) AS first_gap
    FROM ends
)
SELECT * EXCLUDE (first_gap), ended AND missing_positions = 0 AS complete, if(complete, NULL, first_gap) AS resume_offset
FROM judged
