-- uses: decoded_messages
SELECT sensor_id, hour_start, count(*) FILTER (in_time) AS on_time, count(*) FILTER (NOT in_time) AS late,
    max(data_no2) FILTER (in_time) AS max_no2, max(data_so2) FILTER (in_time) AS max_so2,
    max(data_co) FILTER (in_time) AS max_co, max(data_o3) FILTER (in_time) AS max_o3
FROM (
    SELECT *, date_trunc('hour', date_time) AS hour_start, local_arrival < hour_start + INTERVAL 70 MINUTE AS in_time
    FROM decoded_messages WHERE clock = 'device'
)
GROUP BY ALL
