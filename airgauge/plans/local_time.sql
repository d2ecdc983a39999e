-- uses: decoded_messages
SELECT message_id, enqueued_time, date_time, date_trunc('hour', date_time) AS hour_start,
    (device_time AT TIME ZONE 'UTC') AT TIME ZONE 'America/Guatemala' AS device_local_time
FROM decoded_messages WHERE clock = 'arrival'
