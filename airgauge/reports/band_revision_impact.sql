-- uses: scored_hours
WITH compared AS (
    SELECT sensor_id, aqi,
        greatest(coalesce(no2.score, 0), coalesce(so2.score, 0), coalesce(co.score, 0), coalesce(o3.score, 0))
            AS revised
    FROM scored_hours
    LEFT JOIN stored_value_scores no2
        ON no2.scheme = 'revised' AND no2.pollutant = 'NO2' AND no2.value IS NOT DISTINCT FROM max_no2
    LEFT JOIN stored_value_scores so2
        ON so2.scheme = 'revised' AND so2.pollutant = 'SO2' AND so2.value IS NOT DISTINCT FROM max_so2
    LEFT JOIN stored_value_scores co
        ON co.scheme = 'revised' AND co.pollutant = 'CO' AND co.value IS NOT DISTINCT FROM lookback_co
    LEFT JOIN stored_value_scores o3
        ON o3.scheme = 'revised' AND o3.pollutant = 'O3' AND o3.value IS NOT DISTINCT FROM lookback_o3
)
SELECT sensor_id, count(*) AS hours,
    count(*) FILTER (revised > aqi) AS raised, count(*) FILTER (revised < aqi) AS lowered,
    count(*) FILTER (aqi > 100) AS legacy_over_100, count(*) FILTER (revised > 100) AS revised_over_100,
    max(aqi) AS legacy_peak, max(revised) AS revised_peak
FROM compared GROUP BY sensor_id
