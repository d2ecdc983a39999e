-- How far each sender's clock is ahead on each day.
-- uses: parsed_messages
WITH hours AS (
    SELECT device_id, date_trunc('hour', enqueued_time) AS arrival_hour,
        max(epoch_us(device_time) - epoch_us(enqueued_time)) / 1e6 AS ahead_s
    FROM parsed_messages WHERE device_id IS NOT NULL AND device_time IS NOT NULL GROUP BY ALL
), days AS (
    SELECT device_id, arrival_hour::date AS arrival_date, count(*) AS hours, median(ahead_s) AS ahead_s
    FROM hours GROUP BY ALL
)
SELECT *, CASE
    WHEN abs(ahead_s) <= 60 THEN 'on_time'
    WHEN EXISTS (FROM range(-14, 15) zones(zone) WHERE abs(ahead_s - zone * 3600) <= 60) THEN 'wrong_zone'
    WHEN abs(ahead_s) > 86400 THEN 'unset'
    ELSE 'drifted' END AS status
FROM days
