-- uses: stage_complaints
WITH watched AS (
    SELECT
        complaint_type,
        coalesce(closed_at <= horizon, false) AS is_closed,
        epoch_us(if(is_closed, closed_at, horizon)) - epoch_us(created_at) AS duration
    FROM (SELECT *, (SELECT max(ingested_at) FROM raw_complaints) AS horizon FROM stage_complaints)
    WHERE created_at < horizon AND (closed_at IS NULL OR closed_at > created_at)
), steps AS (
    SELECT
        complaint_type, duration,
        count(*) FILTER (is_closed) AS closing,
        count(*) FILTER (NOT is_closed) AS leaving,
        sum(count(*)) OVER (PARTITION BY complaint_type ORDER BY duration DESC) AS lasting
    FROM watched GROUP BY complaint_type, duration
)
SELECT
    complaint_type,
    ((duration + 86399999999) // 86400000000)::INT AS age_days,
    max(lasting)::BIGINT AS at_risk,
    sum(closing)::BIGINT AS closed,
    sum(leaving)::BIGINT AS censored,
    min(still_open) AS share_open
FROM (SELECT *, product(1 - closing / lasting) OVER (PARTITION BY complaint_type ORDER BY duration) AS still_open FROM steps)
GROUP BY ALL
