-- uses: build_mart
SELECT borough, complaint_date, count(*) - count(temp_max_c) AS unmatched
FROM build_mart
GROUP BY ALL HAVING unmatched > 0
ORDER BY complaint_date, borough
LIMIT 20
