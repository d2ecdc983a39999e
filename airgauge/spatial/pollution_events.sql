-- uses: scored_hours, station_links
WITH RECURSIVE unhealthy AS (
    SELECT sensor_id, hour_start, aqi, row_number() OVER (ORDER BY hour_start, sensor_id) AS node
    FROM scored_hours WHERE aqi > 100
), links AS (
    SELECT a.node AS a, b.node AS b FROM unhealthy a JOIN unhealthy b USING (sensor_id)
    WHERE abs(date_diff('hour', a.hour_start, b.hour_start)) = 1
    UNION ALL
    SELECT a.node, b.node FROM station_links
    JOIN unhealthy a ON a.sensor_id = sensor_a
    JOIN unhealthy b ON b.sensor_id = sensor_b AND b.hour_start = a.hour_start
), labelled(node, event) USING KEY (node) AS (
    SELECT node, node FROM unhealthy
    UNION ALL
    SELECT b, min(labelled.event)
    FROM labelled JOIN links ON a = labelled.node JOIN recurring.labelled known ON known.node = b
    WHERE labelled.event < known.event
    GROUP BY b
)
SELECT min(hour_start) AS first_hour, arg_min(sensor_id, node) AS first_sensor, max(hour_start) AS last_hour,
    count(DISTINCT sensor_id) AS sensors, count(*) AS sensor_hours, max(aqi) AS peak_aqi
FROM unhealthy JOIN labelled USING (node) GROUP BY event
