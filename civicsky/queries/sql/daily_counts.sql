-- uses: stage_complaints
SELECT complaint_date, count(*) AS complaints FROM stage_complaints GROUP BY complaint_date
