-- uses: checked_lines
SELECT run_id, position, line_no, unnest(failed) AS check_name FROM checked_lines
