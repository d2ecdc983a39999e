-- uses: scheduled_score_rows
SELECT table_name, date_trunc('hour', moment) AS hour_start, count(*) AS row_count,
    count(DISTINCT sensor_id) AS sensors, max(level) AS peak
FROM (
    SELECT 'readings' AS table_name, date_time AS moment, sensor_id, data_no2::double AS level FROM iot_data
    UNION ALL SELECT 'readings', date_time, sensor_id, data_no2::double FROM decoded_messages WHERE clock = 'arrival'
    UNION ALL SELECT 'scores', measure_window_end, sensor_id, general_aqi::double FROM processed_history
    UNION ALL SELECT 'scores', measure_window_end, sensor_id, general_aqi::double FROM scheduled_score_rows
)
GROUP BY ALL
