-- uses: response_records failed_attempts
SELECT * FROM response_records ANTI JOIN failed_attempts USING (attempt_id) WHERE age BETWEEN 0 AND 90
