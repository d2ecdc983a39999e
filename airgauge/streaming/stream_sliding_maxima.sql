-- uses: decoded_messages
WITH windowed AS (
    SELECT district, data_co, data_o3, date_trunc('hour', date_time) - to_hours(unnest(range(8))) AS window_start
    FROM decoded_messages JOIN stations USING (sensor_id)
    WHERE clock = 'arrival' AND district IS NOT NULL
)
SELECT district, window_start, window_start + INTERVAL 8 HOUR AS window_end, count(*) AS readings,
    max(data_co) FILTER (data_co <> 0 AND data_co::double BETWEEN co.valid_min AND co.valid_max) AS max_co,
    max(data_o3) FILTER (data_o3 <> 0 AND data_o3::double BETWEEN o3.valid_min AND o3.valid_max) AS max_o3
FROM windowed JOIN measure_limits co ON co.measure = 'CO' JOIN measure_limits o3 ON o3.measure = 'O3'
GROUP BY district, window_start
