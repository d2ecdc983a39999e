-- uses: parsed_messages
WITH sent AS (
    SELECT message_id, unnest(['CO', 'O3', 'NO2', 'SO2', 'humidity', 'temperature']) AS measure,
        unnest([sent_co, sent_o3, sent_no2, sent_so2, sent_humidity, sent_temperature]) AS value
    FROM parsed_messages
), faults AS (
    SELECT message_id, bool_or(NOT isfinite(value)) AS not_finite,
        bool_or(value NOT BETWEEN valid_min AND valid_max) AS out_of_range
    FROM sent JOIN measure_limits USING (measure) GROUP BY message_id
)
SELECT DISTINCT message_id,
    CASE WHEN body IS NULL OR octet_length(body) = 0 THEN 'empty_body'
         WHEN object IS NULL THEN 'not_json'
         WHEN sensor_id IS NULL OR sensor_id = '' THEN 'no_device'
         WHEN coalesce(sent_co, sent_o3, sent_no2, sent_so2) IS NULL THEN 'no_pollutant'
         WHEN not_finite THEN 'not_finite'
         WHEN out_of_range THEN 'out_of_range'
         ELSE 'accepted' END AS verdict,
    sensor_id, octet_length(body)::int AS body_bytes
FROM parsed_messages JOIN faults USING (message_id)
