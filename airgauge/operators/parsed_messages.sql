-- Every delivery with its body's fields as they were sent.
WITH objects AS (
    SELECT *, CASE WHEN json_type(content) = 'OBJECT' THEN content END AS object
    FROM (SELECT *, try_cast(try(decode(body)) AS json) AS content FROM hub_messages)
)
SELECT *,
    object ->> 'deviceId' AS sensor_id,
    CASE json_type(object, 'TIMESTAMP')
        WHEN 'VARCHAR' THEN CASE
            WHEN regexp_matches(object ->> 'TIMESTAMP', ':.*(Z|[+-][\d:]+)$')
            THEN make_timestamp(epoch_us(try_cast(object ->> 'TIMESTAMP' AS timestamptz)))
            ELSE try_cast(object ->> 'TIMESTAMP' AS timestamp) END
        WHEN 'UBIGINT' THEN make_timestamp(try_cast(object ->> 'TIMESTAMP' AS bigint) * 1000000)
    END AS device_time,
    CASE WHEN json_type(object, 'CO') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(object ->> 'CO' AS double) END AS sent_co,
    CASE WHEN json_type(object, 'O3') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(object ->> 'O3' AS double) END AS sent_o3,
    CASE WHEN json_type(object, 'NO2') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(object ->> 'NO2' AS double) END AS sent_no2,
    CASE WHEN json_type(object, 'SO2') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(object ->> 'SO2' AS double) END AS sent_so2,
    CASE WHEN json_type(object, 'humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(object ->> 'humidity' AS double) END AS sent_humidity,
    CASE WHEN json_type(object, 'temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(object ->> 'temperature' AS double) END AS sent_temperature
FROM objects
