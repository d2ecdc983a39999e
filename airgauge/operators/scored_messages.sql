-- Each decoded message that names a sensor, once per clock, with the AQI of its own values.
-- uses: all_value_scores
SELECT DISTINCT messages.*,
    greatest(coalesce(no2.score, 0), coalesce(so2.score, 0), coalesce(co.score, 0), coalesce(o3.score, 0)) AS aqi
FROM decoded_messages messages
LEFT JOIN all_value_scores no2
    ON no2.scheme = 'legacy' AND no2.pollutant = 'NO2' AND no2.value IS NOT DISTINCT FROM data_no2
LEFT JOIN all_value_scores so2
    ON so2.scheme = 'legacy' AND so2.pollutant = 'SO2' AND so2.value IS NOT DISTINCT FROM data_so2
LEFT JOIN all_value_scores co
    ON co.scheme = 'legacy' AND co.pollutant = 'CO' AND co.value IS NOT DISTINCT FROM data_co
LEFT JOIN all_value_scores o3
    ON o3.scheme = 'legacy' AND o3.pollutant = 'O3' AND o3.value IS NOT DISTINCT FROM data_o3
WHERE sensor_id IS NOT NULL
