-- uses: delays
SELECT * FROM delays WHERE log_id IS NOT NULL
