SELECT sensor_id, date_time AS gap_start, coalesce(next_time, newest) AS gap_end,
    (epoch_us(gap_end) - epoch_us(date_time)) / 1e6 AS gap_seconds, next_time IS NULL AS ongoing
FROM (
    SELECT *, lead(date_time) OVER (PARTITION BY sensor_id ORDER BY date_time) AS next_time,
        max(date_time) OVER () AS newest
    FROM (SELECT DISTINCT sensor_id, date_time FROM iot_data)
)
WHERE sensor_id IS NOT NULL AND gap_seconds > 7200
