-- uses: parsed_messages
SELECT message_id, device_time, sensor_id, sent_co AS co, sent_so2 AS so2, sent_o3 AS o3, sent_no2 AS no2,
    sent_temperature AS temperature, sent_humidity AS humidity, device_time::date AS reading_date
FROM parsed_messages
