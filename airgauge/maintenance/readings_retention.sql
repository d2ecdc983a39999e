SELECT sensor_id, reading_date, if(reading_date < max(reading_date) OVER () - 2, 'summary', 'raw') AS tier,
    count(*) AS readings,
    max(data_co) AS max_co, max(data_o3) AS max_o3, max(data_no2) AS max_no2, max(data_so2) AS max_so2,
    avg(temp) AS temp_avg, avg(humidity) AS humidity_avg
FROM (SELECT *, date_time::date AS reading_date FROM iot_data)
GROUP BY sensor_id, reading_date
