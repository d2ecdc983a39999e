-- Every delivery as a reading, once on the arrival clock and, if it has a sensor and a time, on the device's.
-- uses: parsed_messages
WITH timed AS (
    SELECT *, 'arrival' AS clock, enqueued_time AS utc FROM parsed_messages
    UNION ALL
    SELECT *, 'device', device_time FROM parsed_messages WHERE sensor_id IS NOT NULL AND device_time IS NOT NULL
), filled AS (
    SELECT clock, message_id, enqueued_time, device_time, sensor_id,
        (utc AT TIME ZONE 'UTC') AT TIME ZONE 'America/Guatemala' AS date_time,
        (enqueued_time AT TIME ZONE 'UTC') AT TIME ZONE 'America/Guatemala' AS local_arrival,
        if(NOT isnan(sent_co), sent_co, 0)::float AS data_co,
        if(NOT isnan(sent_o3), sent_o3, 0)::float AS data_o3,
        if(NOT isnan(sent_no2), sent_no2, 0)::float AS data_no2,
        if(NOT isnan(sent_so2), sent_so2, 0)::float AS data_so2,
        if(NOT isnan(sent_humidity), sent_humidity, 0)::float AS humidity,
        if(NOT isnan(sent_temperature), sent_temperature, 0)::float AS temp
    FROM timed
)
SELECT *,
    sha256(concat_ws('_', sensor_id || '_' || strftime(date_time, '%d%m%Y.%H%M%S'),
        array_to_string(list_transform([data_co, data_o3, data_no2, data_so2, humidity, temp], lambda x:
            CASE WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
                 WHEN x = 0 OR (abs(x::double) >= 1e-3 AND abs(x::double) < 1e7) THEN x::varchar
                 ELSE regexp_replace(printf('%.8e', x::varchar::double), '(\.\d+?)0*e\+?(-?)0*', '\1E\2')
            END), '_'))) AS entry_uid
FROM filled
