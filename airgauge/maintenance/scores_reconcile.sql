-- uses: compact_history, scored_hours
SELECT sensor_id, hour_start, coalesce(stored_rows, 0) AS stored_rows, general_aqi AS stored_aqi, aqi AS fresh_aqi,
    CASE WHEN general_aqi IS NULL THEN 'unscored' WHEN aqi IS NULL THEN 'no_readings'
         WHEN general_aqi = aqi THEN 'match' ELSE 'differs' END AS status
FROM (SELECT *, measure_window_end AS hour_start FROM compact_history)
FULL JOIN scored_hours USING (sensor_id, hour_start)
