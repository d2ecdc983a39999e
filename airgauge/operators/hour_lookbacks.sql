-- Every stored sensor-hour with the maxima and means that it is scored by.
SELECT sensor_id, hour_start,
    max(data_co) FILTER (date_time >= hour_start) AS max_co,
    max(data_o3) FILTER (date_time >= hour_start) AS max_o3,
    max(data_no2) FILTER (date_time >= hour_start) AS max_no2,
    max(data_so2) FILTER (date_time >= hour_start) AS max_so2,
    max(data_co) AS lookback_co,
    max(data_o3) AS lookback_o3,
    avg(temp) FILTER (date_time >= hour_start) AS temp_avg,
    avg(humidity) FILTER (date_time >= hour_start) AS humidity_avg
FROM (SELECT DISTINCT sensor_id, date_trunc('hour', date_time) AS hour_start FROM iot_data)
JOIN iot_data USING (sensor_id)
WHERE date_time > hour_start - INTERVAL 10 HOUR AND date_time < hour_start + INTERVAL 1 HOUR
GROUP BY ALL
