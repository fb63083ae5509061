-- uses: delays
SELECT * EXCLUDE (log_id) FROM delays
