-- uses: counter_names, counter_points
WITH in_range AS (
    SELECT *
    FROM counter_points
    WHERE bucket_start >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
        AND bucket_start < TIMESTAMPTZ '2026-03-08 00:00:00+00'
)
SELECT metric, coalesce(sum(delta), 0)::BIGINT AS total, count(delta) AS point_count,
    max(delta) AS peak_delta, first(bucket_start ORDER BY delta DESC, bucket_start) AS peak_at
FROM counter_names LEFT JOIN in_range USING (metric)
GROUP BY metric
