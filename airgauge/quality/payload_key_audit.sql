-- uses: parsed_messages
WITH entries AS (
    SELECT message_id, device_id, enqueued_time, entry.key AS json_key, arg_max(entry.type, entry.id) AS kind
    FROM parsed_messages, LATERAL json_each(object) entry
    GROUP BY ALL
)
SELECT json_key,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
         ELSE lower(kind) END AS json_type,
    json_key IN ('TIMESTAMP', 'deviceId', 'CO', 'SO2', 'O3', 'NO2', 'temperature', 'humidity') AS declared,
    count(*) AS messages, count(DISTINCT device_id) AS devices,
    min(enqueued_time) AS first_seen, max(enqueued_time) AS last_seen
FROM entries GROUP BY ALL
