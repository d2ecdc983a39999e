-- uses: decoded_messages
SELECT sensor_id, entry_uid, date_time, data_co, data_o3, data_no2, data_so2, humidity, temp, message_id
FROM decoded_messages WHERE clock = 'device'
QUALIFY row_number() OVER (PARTITION BY entry_uid ORDER BY enqueued_time, message_id) = 1
