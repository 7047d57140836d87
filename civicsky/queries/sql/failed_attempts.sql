-- uses: judged_pages
SELECT attempt_id, min(page_id) AS failed_at FROM judged_pages WHERE outcome NOT IN ('ok', 'empty') GROUP BY attempt_id
