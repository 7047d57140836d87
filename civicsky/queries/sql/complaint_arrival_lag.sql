-- uses: stage_complaints
SELECT
    (first_seen::DATE - complaint_date)::INT AS lag_days,
    count(*) AS complaints,
    sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS cumulative_share
FROM stage_complaints
JOIN (SELECT unique_key, min(ingested_at) AS first_seen FROM raw_complaints GROUP BY unique_key) USING (unique_key)
WHERE first_seen IS NOT NULL
GROUP BY lag_days
