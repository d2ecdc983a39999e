-- uses: decoded_messages
SELECT sensor_id, date_trunc('hour', date_time) AS hour_start, count(*) AS readings,
    max(data_no2) AS max_no2, max(data_so2) AS max_so2, max(data_co) AS max_co, max(data_o3) AS max_o3,
    avg(temp) AS temp_avg, avg(humidity) AS humidity_avg, max(enqueued_time) AS last_arrival
FROM (SELECT DISTINCT * FROM decoded_messages WHERE clock = 'device')
GROUP BY ALL
