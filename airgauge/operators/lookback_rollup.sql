-- The current look-back per sensor and hour.
-- uses: current_hour
SELECT sensor_id, date_trunc('hour', date_time) AS hour_start,
    max(data_no2) AS max_no2, max(data_so2) AS max_so2, max(data_co) AS max_co, max(data_o3) AS max_o3,
    avg(temp) AS temp_avg, avg(humidity) AS humidity_avg,
    max(max(data_co)) OVER (PARTITION BY sensor_id) AS max_co_8hrs,
    max(max(data_o3)) OVER (PARTITION BY sensor_id) AS max_o3_8hrs
FROM iot_data
WHERE date_time > (FROM current_hour) - INTERVAL 10 HOUR
GROUP BY sensor_id, hour_start
