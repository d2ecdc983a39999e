-- uses: decoded_messages
SELECT hour_start AS window_start, hour_start + INTERVAL 1 HOUR AS window_end, sensor_id,
    max(date_time) AS max_date_time, hour_start AS max_timestamp_trunc
FROM (SELECT *, date_trunc('hour', date_time) AS hour_start FROM decoded_messages WHERE clock = 'arrival')
GROUP BY hour_start, sensor_id
