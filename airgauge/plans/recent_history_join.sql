SELECT latest.sensor_id, latest_hour, entry_uid, date_time, data_co, data_o3
FROM (
    SELECT sensor_id, date_trunc('hour', max(date_time)) AS latest_hour
    FROM iot_data WHERE sensor_id IS NOT NULL GROUP BY sensor_id
) latest
LEFT JOIN iot_data
    ON iot_data.sensor_id = latest.sensor_id AND date_time BETWEEN latest_hour - INTERVAL 8 HOUR AND latest_hour
