-- uses: all_value_scores
WITH messages AS (
    SELECT DISTINCT message_id, sensor_id, date_time, date_trunc('hour', date_time) AS hour_start,
        data_co, data_o3, data_no2, data_so2
    FROM decoded_messages WHERE clock = 'arrival' AND sensor_id IS NOT NULL
), peaks AS (
    SELECT m.message_id, m.sensor_id, m.date_time, m.hour_start, max(r.data_co) AS co, max(r.data_o3) AS o3,
        max(r.data_no2) FILTER (r.date_time >= m.hour_start) AS no2,
        max(r.data_so2) FILTER (r.date_time >= m.hour_start) AS so2
    FROM messages m JOIN (FROM messages UNION ALL BY NAME FROM iot_data) r USING (sensor_id)
    WHERE r.date_time > m.hour_start - INTERVAL 10 HOUR AND r.date_time <= m.date_time
        AND (r.date_time < m.date_time OR coalesce(r.message_id <= m.message_id, true))
    GROUP BY ALL
), scored AS (
    SELECT message_id, sensor_id, date_time, hour_start,
        max(score) FILTER (pollutant = 'CO') AS co_aqi, max(score) FILTER (pollutant = 'SO2') AS so2_aqi,
        max(score) FILTER (pollutant = 'NO2') AS no2_aqi, max(score) FILTER (pollutant = 'O3') AS o3_aqi,
        max(coalesce(score, 0)) AS general_aqi
    FROM (SELECT *, unnest(['NO2', 'SO2', 'CO', 'O3']) AS pollutant, unnest([no2, so2, co, o3]) AS value FROM peaks)
    JOIN (FROM all_value_scores WHERE scheme = 'legacy') USING (pollutant, value)
    GROUP BY ALL
)
SELECT * FROM scored
QUALIFY [co_aqi, so2_aqi, no2_aqi, o3_aqi] IS DISTINCT FROM
    lag([co_aqi, so2_aqi, no2_aqi, o3_aqi]) OVER (PARTITION BY sensor_id, hour_start ORDER BY date_time, message_id)
