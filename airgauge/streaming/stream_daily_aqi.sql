-- uses: all_value_scores
WITH hours AS (
    SELECT sensor_id, date_trunc('hour', date_time) AS hour_start, max(COLUMNS('data_.*'))
    FROM decoded_messages WHERE clock = 'arrival' AND sensor_id IS NOT NULL GROUP BY ALL
), scored AS (
    SELECT sensor_id, hour_start,
        greatest(coalesce(no2.score, 0), coalesce(so2.score, 0), coalesce(co.score, 0), coalesce(o3.score, 0)) AS aqi
    FROM hours
    LEFT JOIN all_value_scores no2
        ON no2.scheme = 'legacy' AND no2.pollutant = 'NO2' AND no2.value IS NOT DISTINCT FROM data_no2
    LEFT JOIN all_value_scores so2
        ON so2.scheme = 'legacy' AND so2.pollutant = 'SO2' AND so2.value IS NOT DISTINCT FROM data_so2
    LEFT JOIN all_value_scores co
        ON co.scheme = 'legacy' AND co.pollutant = 'CO' AND co.value IS NOT DISTINCT FROM data_co
    LEFT JOIN all_value_scores o3
        ON o3.scheme = 'legacy' AND o3.pollutant = 'O3' AND o3.value IS NOT DISTINCT FROM data_o3
)
SELECT sensor_id, hour_start::date AS reading_date, count(*)::int AS hours,
    count_if(aqi > 100)::int AS hours_over_100, max(aqi) AS max_aqi, avg(aqi) AS mean_aqi
FROM scored GROUP BY ALL
