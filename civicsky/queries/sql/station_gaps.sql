-- uses: dated_readings
WITH expected AS (
    SELECT
        station_id,
        borough,
        unnest(
            (SELECT generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY) FROM dated_readings)
        )::DATE AS obs_date
    FROM stations
), uncovered AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INT AS stretch
    FROM expected
    ANTI JOIN (SELECT * FROM dated_readings WHERE datatype = 'TMAX' AND value IS NOT NULL) USING (station_id, obs_date)
)
SELECT station_id, borough, min(obs_date) AS gap_start, max(obs_date) AS gap_end, count(*)::INT AS gap_days
FROM uncovered
GROUP BY station_id, borough, stretch
