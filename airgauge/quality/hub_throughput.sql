SELECT shard, date_trunc('hour', enqueued_time) AS hour_start, count(*) AS deliveries,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (sending > 1 AND body IS NOT NULL AND device_id IS NOT NULL) AS resent,
    sum(coalesce(octet_length(body), 0))::bigint AS body_bytes, max(in_minute) AS peak_minute
FROM (
    SELECT *, rank() OVER (PARTITION BY device_id, body ORDER BY enqueued_time, message_id) AS sending,
        count(*) OVER (PARTITION BY shard, date_trunc('minute', enqueued_time)) AS in_minute
    FROM hub_messages
)
GROUP BY ALL
