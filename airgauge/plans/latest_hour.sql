-- uses: current_hour
SELECT sensor_id, date_trunc('hour', date_time) AS window_start,
    date_trunc('hour', date_time) + INTERVAL 1 HOUR AS window_end, max(date_time) AS max_date_time
FROM iot_data WHERE date_time >= (FROM current_hour) GROUP BY ALL
