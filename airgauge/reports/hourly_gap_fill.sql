-- uses: valid_values
WITH measured AS (
    SELECT sensor_id, measure, hour_start, avg(value) AS level
    FROM valid_values WHERE sensor_id IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT sensor_id, measure, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM measured GROUP BY sensor_id, measure
), bracketed AS (
    SELECT c.*, a.level AS earlier, b.level AS later,
        date_diff('hour', a.hour_start, c.hour_start) AS step, date_diff('hour', a.hour_start, b.hour_start) AS span
    FROM calendar c
    ASOF JOIN measured a ON a.sensor_id = c.sensor_id AND a.measure = c.measure AND c.hour_start >= a.hour_start
    ASOF JOIN measured b ON b.sensor_id = c.sensor_id AND b.measure = c.measure AND c.hour_start <= b.hour_start
)
SELECT sensor_id, measure, hour_start,
    CASE WHEN span = 0 THEN earlier WHEN span <= 4 THEN earlier + (later - earlier) * step / span END AS hourly_value,
    CASE WHEN span = 0 THEN 'measured' WHEN span <= 4 THEN 'interpolated' ELSE 'missing' END AS origin
FROM bracketed
