-- Every stored sensor-hour with its legacy scores.
-- uses: hour_lookbacks, stored_value_scores
SELECT hours.*, co.score AS co_aqi, so2.score AS so2_aqi, no2.score AS no2_aqi, o3.score AS o3_aqi,
    greatest(coalesce(no2.score, 0), coalesce(so2.score, 0), coalesce(co.score, 0), coalesce(o3.score, 0)) AS aqi
FROM hour_lookbacks hours
LEFT JOIN stored_value_scores no2
    ON no2.scheme = 'legacy' AND no2.pollutant = 'NO2' AND no2.value IS NOT DISTINCT FROM max_no2
LEFT JOIN stored_value_scores so2
    ON so2.scheme = 'legacy' AND so2.pollutant = 'SO2' AND so2.value IS NOT DISTINCT FROM max_so2
LEFT JOIN stored_value_scores co
    ON co.scheme = 'legacy' AND co.pollutant = 'CO' AND co.value IS NOT DISTINCT FROM lookback_co
LEFT JOIN stored_value_scores o3
    ON o3.scheme = 'legacy' AND o3.pollutant = 'O3' AND o3.value IS NOT DISTINCT FROM lookback_o3
