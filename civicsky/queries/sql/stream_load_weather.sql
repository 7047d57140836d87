-- uses: response_records
SELECT * EXCLUDE (attempt_id, age) FROM response_records WHERE age BETWEEN 0 AND 90
