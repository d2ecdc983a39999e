-- uses: decoded_messages
SELECT sensor_id, entry_uid, date_time, data_co, data_o3, data_no2, data_so2, humidity, temp
FROM (FROM iot_data UNION ALL BY NAME FROM decoded_messages WHERE clock = 'arrival')
QUALIFY row_number() OVER (PARTITION BY entry_uid ORDER BY clock NULLS FIRST, date_time) = 1
