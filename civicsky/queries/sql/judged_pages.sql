SELECT
    *,
    CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
    END AS items,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN items IS NULL OR len([x FOR x IN items IF json_type(x) = 'OBJECT']) < len(items) THEN 'malformed'
        WHEN len(items) = 0 THEN 'empty'
        ELSE 'ok'
    END AS outcome
FROM complaint_pages
