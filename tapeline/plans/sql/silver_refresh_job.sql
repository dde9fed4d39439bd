-- uses: actual_minutes
SELECT *, TIMESTAMPTZ '2026-03-14 00:00:00+00' AS updated_at FROM actual_minutes
UNION ALL
SELECT * FROM minute_aggregates ANTI JOIN actual_minutes USING (symbol, window_start)
