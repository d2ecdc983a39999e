SELECT sensor_id, min(date_time) AS first_seen, max(date_time) AS last_seen, count(*) AS readings, network_last_seen,
    date_diff('hour', max(date_time), network_last_seen)::int AS hours_behind
FROM (SELECT *, max(date_time) OVER () AS network_last_seen FROM iot_data)
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id, network_last_seen
