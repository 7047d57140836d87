-- uses: judged_complaints
SELECT
    unique_key,
    created_at,
    closed_at,
    created_at::DATE AS complaint_date,
    clean_borough AS borough,
    clean_type AS complaint_type,
    zip_code,
    if(has_point, try_cast(latitude AS DOUBLE), NULL) AS lat,
    if(has_point, try_cast(longitude AS DOUBLE), NULL) AS lon,
    if(closed_at > created_at, (epoch_ms(closed_at) - epoch_ms(created_at)) / 3600000, NULL) AS resolution_hours
FROM judged_complaints
WHERE reason IS NULL
