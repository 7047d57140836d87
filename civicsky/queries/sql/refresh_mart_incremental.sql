-- uses: refresh_mart
WITH winners AS (
    SELECT * FROM judged_complaints WHERE loaded AND age = 1 AND unique_key IS NOT NULL
), displaced AS (
    SELECT * FROM judged_complaints SEMI JOIN winners USING (unique_key)
    WHERE NOT loaded QUALIFY age = min(age) OVER (PARTITION BY unique_key)
), touched AS (
    SELECT created_at::DATE AS complaint_date FROM winners
    UNION SELECT created_at::DATE FROM displaced
    UNION SELECT obs_date FROM borough_readings WHERE loaded
)
SELECT * FROM refresh_mart SEMI JOIN touched USING (complaint_date)
