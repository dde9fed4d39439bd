-- uses: actual_minutes
SELECT * FROM actual_minutes
