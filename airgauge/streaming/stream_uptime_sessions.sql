WITH gaps AS (
    SELECT *,
        enqueued_time > lag(enqueued_time) OVER (PARTITION BY device_id ORDER BY enqueued_time) + INTERVAL 90 MINUTE
            AS after_gap
    FROM (SELECT DISTINCT message_id, device_id, enqueued_time FROM hub_messages WHERE device_id IS NOT NULL)
)
SELECT device_id, min(enqueued_time) AS session_start, max(enqueued_time) AS session_end, count(*) AS messages,
    (SELECT max(enqueued_time) FROM hub_messages) > max(enqueued_time) + INTERVAL 90 MINUTE AS went_silent
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY device_id ORDER BY enqueued_time) AS spell FROM gaps)
GROUP BY device_id, spell
