-- uses: parsed_messages
SELECT sensor_id, measure, count(*) AS messages, count(*) FILTER (value IS NULL OR isnan(value)) AS missing,
    count(*) FILTER (value = 0) AS sent_zero, count(*) FILTER (isinf(value)) AS infinite,
    avg(value) FILTER (isfinite(value)) AS mean_sent,
    avg(if(isfinite(value), value, 0)) FILTER (value IS NULL OR NOT isinf(value)) AS mean_filled
FROM (
    SELECT DISTINCT message_id, sensor_id, unnest(['CO', 'O3', 'NO2', 'SO2', 'humidity', 'temperature']) AS measure,
        unnest([sent_co, sent_o3, sent_no2, sent_so2, sent_humidity, sent_temperature])::float AS value
    FROM parsed_messages WHERE sensor_id IS NOT NULL
)
GROUP BY ALL
