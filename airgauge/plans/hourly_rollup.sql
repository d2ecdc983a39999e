-- uses: lookback_rollup, stored_value_scores
SELECT sensor_id, (FROM current_hour) - INTERVAL 10 HOUR AS ms_time, hour_start AS measure_window_end,
    max_no2, max_so2, max_co, max_o3, temp_avg, humidity_avg,
    hour_start - INTERVAL 1 HOUR AS measure_window_start_1hr,
    hour_start - INTERVAL 8 HOUR AS measure_window_start_8hr,
    max_co_8hrs, max_o3_8hrs,
    no2.score::float AS no2_aqi, so2.score::float AS so2_aqi, co.score::float AS co_aqi, o3.score::float AS o3_aqi
FROM lookback_rollup
LEFT JOIN stored_value_scores no2
    ON no2.scheme = 'legacy' AND no2.pollutant = 'NO2' AND no2.value IS NOT DISTINCT FROM max_no2
LEFT JOIN stored_value_scores so2
    ON so2.scheme = 'legacy' AND so2.pollutant = 'SO2' AND so2.value IS NOT DISTINCT FROM max_so2
LEFT JOIN stored_value_scores co
    ON co.scheme = 'legacy' AND co.pollutant = 'CO' AND co.value IS NOT DISTINCT FROM max_co_8hrs
LEFT JOIN stored_value_scores o3
    ON o3.scheme = 'legacy' AND o3.pollutant = 'O3' AND o3.value IS NOT DISTINCT FROM max_o3_8hrs
