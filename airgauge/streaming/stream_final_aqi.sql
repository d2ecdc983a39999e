-- uses: all_value_scores
WITH streamed AS (FROM decoded_messages WHERE clock = 'arrival'), hours AS (
    SELECT sensor_id, hour_start,
        max(data_no2) FILTER (date_time >= hour_start) AS max_no2,
        max(data_so2) FILTER (date_time >= hour_start) AS max_so2,
        max(data_co) AS lookback_co,
        max(data_o3) AS lookback_o3,
        avg(temp) FILTER (date_time >= hour_start) AS temp_avg,
        avg(humidity) FILTER (date_time >= hour_start) AS humidity_avg
    FROM (SELECT DISTINCT sensor_id, date_trunc('hour', date_time) AS hour_start FROM streamed)
    JOIN (FROM iot_data UNION ALL BY NAME FROM streamed) USING (sensor_id)
    WHERE date_time > hour_start - INTERVAL 10 HOUR AND date_time < hour_start + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT sensor_id, hour_start AS measure_window_end,
    co.score AS co_aqi, so2.score AS so2_aqi, no2.score AS no2_aqi, o3.score AS o3_aqi,
    greatest(coalesce(no2.score, 0), coalesce(so2.score, 0), coalesce(co.score, 0), coalesce(o3.score, 0))
        AS general_aqi,
    temp_avg, humidity_avg
FROM hours
LEFT JOIN all_value_scores no2
    ON no2.scheme = 'legacy' AND no2.pollutant = 'NO2' AND no2.value IS NOT DISTINCT FROM max_no2
LEFT JOIN all_value_scores so2
    ON so2.scheme = 'legacy' AND so2.pollutant = 'SO2' AND so2.value IS NOT DISTINCT FROM max_so2
LEFT JOIN all_value_scores co
    ON co.scheme = 'legacy' AND co.pollutant = 'CO' AND co.value IS NOT DISTINCT FROM lookback_co
LEFT JOIN all_value_scores o3
    ON o3.scheme = 'legacy' AND o3.pollutant = 'O3' AND o3.value IS NOT DISTINCT FROM lookback_o3
