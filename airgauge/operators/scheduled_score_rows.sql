-- The rows that scoring runs append every 50 minutes of the message stream.
-- uses: all_value_scores
WITH streamed AS (
    SELECT *, date_trunc('minute', min(local_arrival) OVER ()) AS origin FROM decoded_messages WHERE clock = 'arrival'
), heard AS (
    SELECT DISTINCT time_bucket(INTERVAL 50 MINUTE, date_time, origin) + INTERVAL 50 MINUTE AS run_time,
        date_trunc('hour', date_time) AS hour_start, sensor_id
    FROM streamed
    WHERE hour_start = date_trunc('hour', run_time)
), seen AS (
    SELECT run_time, hour_start, sensor_id,
        max(data_no2) FILTER (date_time >= hour_start) AS max_no2,
        max(data_so2) FILTER (date_time >= hour_start) AS max_so2,
        max(data_co) AS lookback_co,
        max(data_o3) AS lookback_o3,
        avg(temp) FILTER (date_time >= hour_start) AS temp_avg,
        avg(humidity) FILTER (date_time >= hour_start) AS humidity_avg
    FROM heard JOIN (FROM iot_data UNION ALL BY NAME FROM streamed) USING (sensor_id)
    WHERE date_time > hour_start - INTERVAL 10 HOUR AND date_time < run_time
    GROUP BY ALL
), scored AS (
    SELECT seen.*, co.score AS co_aqi, so2.score AS so2_aqi, no2.score AS no2_aqi, o3.score AS o3_aqi,
        greatest(coalesce(no2.score, 0), coalesce(so2.score, 0), coalesce(co.score, 0), coalesce(o3.score, 0)) AS aqi
    FROM seen
    LEFT JOIN all_value_scores no2
        ON no2.scheme = 'legacy' AND no2.pollutant = 'NO2' AND no2.value IS NOT DISTINCT FROM max_no2
    LEFT JOIN all_value_scores so2
        ON so2.scheme = 'legacy' AND so2.pollutant = 'SO2' AND so2.value IS NOT DISTINCT FROM max_so2
    LEFT JOIN all_value_scores co
        ON co.scheme = 'legacy' AND co.pollutant = 'CO' AND co.value IS NOT DISTINCT FROM lookback_co
    LEFT JOIN all_value_scores o3
        ON o3.scheme = 'legacy' AND o3.pollutant = 'O3' AND o3.value IS NOT DISTINCT FROM lookback_o3
)
SELECT run_time,
    hour_start - INTERVAL 1 HOUR AS measure_window_start_1hr,
    hour_start - INTERVAL 8 HOUR AS measure_window_start_8hr,
    hour_start AS measure_window_end,
    co_aqi::float AS co_aqi, so2_aqi::float AS so2_aqi, no2_aqi::float AS no2_aqi, o3_aqi::float AS o3_aqi,
    aqi AS general_aqi, temp_avg, humidity_avg,
    sha256(concat_ws('_', hour_start, sensor_id,
        array_to_string(list_transform([co_aqi::float, o3_aqi::float, no2_aqi::float, so2_aqi::float], lambda x:
            CASE WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
                 WHEN x = 0 OR (abs(x::double) >= 1e-3 AND abs(x::double) < 1e7) THEN x::varchar
                 ELSE regexp_replace(printf('%.8e', x::varchar::double), '(\.\d+?)0*e\+?(-?)0*', '\1E\2')
            END), '_'),
        replace(replace(concat_ws('_', humidity_avg, temp_avg), 'inf', 'Infinity'), 'nan', 'NaN'))) AS entry_uid,
    sensor_id
FROM scored
UNION ALL BY NAME
SELECT run_time, 0 AS general_aqi, sha256('') AS entry_uid FROM heard WHERE sensor_id IS NULL
