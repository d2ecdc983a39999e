-- An alert is raised by the first message above 150 among those that the same later message clears.
-- uses: scored_messages
WITH numbered AS (
    SELECT sensor_id, message_id, date_time, aqi, row_number() OVER (ORDER BY enqueued_time, message_id) AS n
    FROM scored_messages WHERE clock = 'arrival'
), ending AS (
    SELECT *, min(n) FILTER (aqi <= 100) OVER (PARTITION BY sensor_id ORDER BY n DESC) AS cleared_n FROM numbered
), starting AS (
    SELECT *, min(n) FILTER (aqi > 150) OVER (PARTITION BY sensor_id, cleared_n) AS raised_n FROM ending
)
SELECT sensor_id, arg_min(message_id, n) AS raised_by, arg_min(date_time, n) AS raised_at,
    max(date_time) FILTER (n = cleared_n) AS cleared_at, count(*) FILTER (aqi > 100) AS readings, max(aqi) AS peak_aqi
FROM starting WHERE n >= raised_n GROUP BY sensor_id, raised_n
