-- uses: complaint_rows=complaints_after_load stage_complaints
SELECT * FROM stage_complaints
