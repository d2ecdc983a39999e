-- uses: decoded_messages
SELECT message_id, sensor_id, entry_uid, date_time, data_co, data_o3, data_no2, data_so2, humidity, temp
FROM decoded_messages WHERE clock = 'arrival'
