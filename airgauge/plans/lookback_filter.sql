-- uses: current_hour
SELECT * FROM iot_data WHERE date_time > (FROM current_hour) - INTERVAL 10 HOUR
