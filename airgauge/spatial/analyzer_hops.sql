-- uses: station_links
WITH RECURSIVE chains(sensor_id, hops, anchor_id) USING KEY (sensor_id) AS (
    SELECT sensor_id, 0, sensor_id FROM stations
    WHERE sensor_id IN (SELECT sensor_id FROM analyzer_hours WHERE quality_flag = 'ok')
    UNION ALL
    SELECT sensor_b, min(hops) + 1, min(anchor_id)
    FROM chains JOIN station_links ON sensor_a = chains.sensor_id
    WHERE sensor_b NOT IN (SELECT sensor_id FROM recurring.chains)
    GROUP BY sensor_b
)
SELECT sensor_id, hops, anchor_id FROM stations LEFT JOIN chains USING (sensor_id)
