-- uses: dated_readings
WITH readings AS (
    SELECT station_id, datatype, obs_date, max(value)::DOUBLE AS value
    FROM dated_readings
    WHERE station_id IS NOT NULL AND value IS NOT NULL AND datatype IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'AWND')
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        value - avg(value) OVER (
            PARTITION BY datatype, obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS difference
    FROM readings
)
SELECT
    station_id,
    datatype,
    count(*) AS days_compared,
    avg(difference) AS mean_difference,
    avg(abs(difference)) AS mean_distance,
    max(abs(difference)) AS max_distance
FROM compared
WHERE difference IS NOT NULL
GROUP BY station_id, datatype
