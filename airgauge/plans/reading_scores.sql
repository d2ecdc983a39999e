-- uses: stored_value_scores
SELECT sensor_id, entry_uid, date_time,
    no2.score AS no2_aqi, so2.score AS so2_aqi, co.score AS co_aqi, o3.score AS o3_aqi,
    greatest(coalesce(no2.score, 0), coalesce(so2.score, 0), coalesce(co.score, 0), coalesce(o3.score, 0))
        AS general_aqi,
    CASE WHEN general_aqi BETWEEN 1 AND 49 THEN 1 WHEN general_aqi BETWEEN 52 AND 99 THEN 2
         WHEN general_aqi BETWEEN 102 AND 149 THEN 3 WHEN general_aqi BETWEEN 152 AND 199 THEN 4
         WHEN general_aqi BETWEEN 202 AND 249 THEN 5 WHEN general_aqi >= 252 THEN 6 END AS aqi_range
FROM iot_data
LEFT JOIN stored_value_scores no2
    ON no2.scheme = 'legacy' AND no2.pollutant = 'NO2' AND no2.value IS NOT DISTINCT FROM data_no2
LEFT JOIN stored_value_scores so2
    ON so2.scheme = 'legacy' AND so2.pollutant = 'SO2' AND so2.value IS NOT DISTINCT FROM data_so2
LEFT JOIN stored_value_scores co
    ON co.scheme = 'legacy' AND co.pollutant = 'CO' AND co.value IS NOT DISTINCT FROM data_co
LEFT JOIN stored_value_scores o3
    ON o3.scheme = 'legacy' AND o3.pollutant = 'O3' AND o3.value IS NOT DISTINCT FROM data_o3
