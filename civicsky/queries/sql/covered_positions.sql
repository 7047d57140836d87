-- uses: judged_pages
SELECT DISTINCT attempt_id, unnest(range(page_offset::BIGINT, page_offset::BIGINT + len(items))) AS position
FROM judged_pages WHERE outcome = 'ok'
