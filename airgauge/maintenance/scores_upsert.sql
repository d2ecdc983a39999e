-- uses: compact_history, score_rows
SELECT fresh.*, if(stored_rows IS NULL, 'inserted', 'updated') AS outcome
FROM score_rows fresh LEFT JOIN compact_history USING (sensor_id, measure_window_end)
UNION ALL BY NAME
SELECT * EXCLUDE (stored_rows, versions), 'kept' AS outcome
FROM compact_history ANTI JOIN score_rows USING (sensor_id, measure_window_end)
