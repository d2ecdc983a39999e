-- uses: parsed_messages
WITH messages AS (
    SELECT DISTINCT ON (message_id) * FROM parsed_messages WHERE object IS NOT NULL
), fields AS (
    SELECT message_id, lower(field.key) AS key, arg_min(field.value ->> '$', field.id) AS text
    FROM messages, json_each(object) AS field GROUP BY ALL
), strict AS (
    SELECT message_id, sensor_id, enqueued_time,
        unnest(['CO', 'O3', 'NO2', 'SO2', 'humidity', 'temperature']) AS measure,
        unnest([sent_co, sent_o3, sent_no2, sent_so2, sent_humidity, sent_temperature]) AS sent
    FROM messages
)
SELECT strict.message_id, coalesce(sensor_id, id.text) AS sensor_id,
    (enqueued_time AT TIME ZONE 'UTC') AT TIME ZONE 'America/Guatemala' AS date_time,
    measure, try_cast(fields.text AS double)::float AS value
FROM strict
JOIN measure_limits USING (measure)
JOIN fields ON fields.message_id = strict.message_id AND fields.key = lower(measure)
JOIN fields AS id ON id.message_id = strict.message_id AND id.key = 'deviceid'
WHERE sent IS NULL AND id.text IS NOT NULL AND try_cast(fields.text AS double) BETWEEN valid_min AND valid_max
