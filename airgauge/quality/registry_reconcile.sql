WITH ids AS (
    SELECT sensor_id, translate(trim(sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS folded,
        sensor_id IN (SELECT sensor_id FROM stations) AS registered,
        (SELECT count(*) FROM iot_data WHERE iot_data.sensor_id = seen.sensor_id) AS stored_rows,
        (SELECT count(DISTINCT message_id) FROM hub_messages WHERE device_id = seen.sensor_id) AS messages
    FROM (
        SELECT sensor_id FROM stations UNION SELECT sensor_id FROM iot_data UNION SELECT device_id FROM hub_messages
    ) seen
    WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, stored_rows, messages,
    CASE WHEN NOT registered THEN 'unregistered' WHEN messages > 0 THEN 'active'
         WHEN stored_rows > 0 THEN 'stopped' ELSE 'never_seen' END AS status,
    (SELECT min(known.sensor_id) FROM ids known
     WHERE known.registered AND NOT ids.registered AND known.folded = ids.folded) AS suggested_id
FROM ids
