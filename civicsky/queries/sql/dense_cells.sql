-- uses: judged_complaints
SELECT
    floor(north * 500::DECIMAL(3))::INT AS cell_y,
    floor(east * 500::DECIMAL(3))::INT AS cell_x,
    count(*) AS complaints
FROM judged_complaints
WHERE reason IS NULL AND has_point
GROUP BY cell_y, cell_x
QUALIFY count(*) > avg(count(*)) OVER ()
