-- uses: counter_points
SELECT * FROM counter_points
