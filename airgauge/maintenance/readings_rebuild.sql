-- uses: clock_offsets
WITH firsts AS (
    SELECT DISTINCT ON (body) * FROM parsed_messages WHERE object IS NOT NULL ORDER BY enqueued_time, message_id
), fields AS (
    SELECT message_id, lower(field.key) AS key, arg_min(field.value ->> '$', field.id) AS text
    FROM firsts, json_each(object) AS field GROUP BY ALL
), measured AS (
    SELECT strict.message_id, measure, coalesce(sent, try_cast(text AS double)) AS value
    FROM (
        SELECT message_id, unnest(['CO', 'O3', 'NO2', 'SO2', 'humidity', 'temperature']) AS measure,
            unnest([sent_co, sent_o3, sent_no2, sent_so2, sent_humidity, sent_temperature]) AS sent
        FROM firsts
    ) strict
    JOIN measure_limits USING (measure)
    JOIN fields ON fields.message_id = strict.message_id AND key = lower(measure)
    WHERE try_cast(value AS float)::double BETWEEN valid_min AND valid_max
), named AS (
    SELECT firsts.message_id, enqueued_time, coalesce(sensor_id, text) AS sent_id,
        epoch_us(enqueued_time) - epoch_us(device_time) + round(ahead_s * 1e6)::bigint AS delay,
        coalesce(delay BETWEEN -60e6 AND 7 * 86400e6, false) AS believable
    FROM firsts
    JOIN fields ON fields.message_id = firsts.message_id AND key = 'deviceid' AND text IS NOT NULL
    LEFT JOIN clock_offsets ON clock_offsets.device_id = firsts.device_id AND arrival_date = enqueued_time::date
)
SELECT message_id,
    coalesce((
        SELECT arg_min(sensor_id, (sensor_id <> sent_id, sensor_id)) FROM stations
        WHERE translate(trim(sensor_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(trim(sent_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ), sent_id) AS sensor_id,
    ((enqueued_time - to_microseconds(if(believable, greatest(delay, 0), 0))) AT TIME ZONE 'UTC')
        AT TIME ZONE 'America/Guatemala' AS date_time,
    if(believable, 'device', 'arrival') AS time_source, data_co, data_o3, data_no2, data_so2, humidity, temp
FROM named LEFT JOIN (
    SELECT message_id,
        max(value) FILTER (measure = 'CO')::float AS data_co, max(value) FILTER (measure = 'O3')::float AS data_o3,
        max(value) FILTER (measure = 'NO2')::float AS data_no2, max(value) FILTER (measure = 'SO2')::float AS data_so2,
        max(value) FILTER (measure = 'humidity')::float AS humidity,
        max(value) FILTER (measure = 'temperature')::float AS temp
    FROM measured GROUP BY message_id
) USING (message_id)
