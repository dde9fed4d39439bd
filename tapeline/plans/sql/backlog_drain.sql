-- uses: run_events
WITH minutes AS (
    SELECT run_id, floor(epoch(published_at) / 60)::BIGINT AS published_in,
        floor(epoch(processed_at) / 60)::BIGINT AS processed_in
    FROM run_events
), grid AS (
    SELECT run_id,
        unnest(range(min(published_in), max(coalesce(processed_in, published_in)) + 1)) AS minute_no
    FROM minutes
    GROUP BY run_id
)
SELECT run_id, to_timestamp(minute_no * 60) AS bucket_start,
    count(*) FILTER (published_in = minute_no) AS published,
    count(*) FILTER (processed_in = minute_no) AS processed,
    count(*) FILTER (published_in <= minute_no) - count(*) FILTER (processed_in <= minute_no) AS backlog
FROM grid JOIN minutes USING (run_id)
GROUP BY ALL
