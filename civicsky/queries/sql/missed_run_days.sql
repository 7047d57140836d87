WITH missed AS (
    SELECT unnest(generate_series(min(ran_at)::DATE, max(ran_at)::DATE, INTERVAL 1 DAY))::DATE AS missed_date
    FROM run_log
    EXCEPT SELECT ran_at::DATE FROM run_log
)
SELECT
    missed_date,
    ran_at AS last_success,
    (missed_date - ran_at::DATE)::INT AS days_since,
    (SELECT count(*) FROM raw_complaints WHERE ingested_at::DATE = missed_date) AS orphan_rows
FROM missed
ASOF JOIN run_log ON ran_at < missed_date::TIMESTAMP
