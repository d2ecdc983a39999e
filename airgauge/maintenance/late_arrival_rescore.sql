-- uses: scored_hours, all_value_scores
WITH reached AS (
    SELECT sensor_id, hour_start, aqi, count(message_id) AS new_readings,
        max(data_no2) FILTER (date_time >= hour_start) AS max_no2,
        max(data_so2) FILTER (date_time >= hour_start) AS max_so2,
        max(data_co) AS lookback_co, max(data_o3) AS lookback_o3
    FROM (SELECT sensor_id, hour_start, aqi FROM scored_hours)
    JOIN (FROM iot_data UNION ALL BY NAME SELECT DISTINCT * FROM decoded_messages WHERE clock = 'device')
        USING (sensor_id)
    WHERE date_time > hour_start - INTERVAL 10 HOUR AND date_time < hour_start + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT sensor_id, hour_start, new_readings, aqi AS old_aqi,
    greatest(coalesce(no2.score, 0), coalesce(so2.score, 0), coalesce(co.score, 0), coalesce(o3.score, 0)) AS new_aqi
FROM reached
LEFT JOIN all_value_scores no2
    ON no2.scheme = 'legacy' AND no2.pollutant = 'NO2' AND no2.value IS NOT DISTINCT FROM max_no2
LEFT JOIN all_value_scores so2
    ON so2.scheme = 'legacy' AND so2.pollutant = 'SO2' AND so2.value IS NOT DISTINCT FROM max_so2
LEFT JOIN all_value_scores co
    ON co.scheme = 'legacy' AND co.pollutant = 'CO' AND co.value IS NOT DISTINCT FROM lookback_co
LEFT JOIN all_value_scores o3
    ON o3.scheme = 'legacy' AND o3.pollutant = 'O3' AND o3.value IS NOT DISTINCT FROM lookback_o3
WHERE new_readings > 0
