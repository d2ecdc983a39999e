-- uses: stored_value_scores
WITH hours AS (
    SELECT sensor_id, date_trunc('hour', date_time) AS hour_start,
        max(data_co) AS max_co, max(data_o3) AS max_o3, avg(data_co) AS mean_co, avg(data_o3) AS mean_o3
    FROM iot_data GROUP BY ALL
), windows AS (
    SELECT sensor_id, own.hour_start, count(*)::int AS hours_covered,
        max(past.max_co) AS max_co_8h, max(past.max_o3) AS max_o3_8h,
        if(count(past.mean_co) >= 6, avg(past.mean_co), NULL) AS mean_co_8h,
        if(count(past.mean_o3) >= 6, avg(past.mean_o3), NULL) AS mean_o3_8h
    FROM hours own JOIN hours past USING (sensor_id)
    WHERE past.hour_start BETWEEN own.hour_start - INTERVAL 7 HOUR AND own.hour_start
    GROUP BY ALL
)
SELECT windows.*, co.score AS co_aqi, o3.score AS o3_aqi
FROM windows
LEFT JOIN stored_value_scores co
    ON co.scheme = 'legacy' AND co.pollutant = 'CO' AND co.value IS NOT DISTINCT FROM max_co_8h
LEFT JOIN stored_value_scores o3
    ON o3.scheme = 'legacy' AND o3.pollutant = 'O3' AND o3.value IS NOT DISTINCT FROM max_o3_8h
