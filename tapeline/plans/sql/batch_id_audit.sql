-- uses: planned_ids, checked_lines
WITH observed AS (
    SELECT run_id, line_id AS event_id, count(*) AS lines, min(position) AS first_position
    FROM checked_lines
    WHERE line_id IS NOT NULL
    GROUP BY run_id, line_id
)
SELECT run_id, event_id,
    CASE
        WHEN lines IS NULL THEN 'missing'
        WHEN position IS NULL THEN 'unexpected'
        WHEN lines > 1 THEN 'duplicate'
        WHEN first_position != position THEN 'misplaced'
    END AS finding,
    coalesce(lines, 0) AS occurrences, position AS expected_position, first_position
FROM planned_ids FULL JOIN observed USING (run_id, event_id)
WHERE finding IS NOT NULL
