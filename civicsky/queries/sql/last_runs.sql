SELECT *, (row_number() OVER (ORDER BY ran_at DESC NULLS FIRST, run_id DESC))::INT AS recency
FROM run_log
QUALIFY recency <= 5
