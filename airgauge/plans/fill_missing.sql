-- uses: parsed_messages
SELECT message_id, sensor_id,
    concat_ws(',',
        if(NOT isnan(sent_co), NULL, 'CO'),
        if(NOT isnan(sent_o3), NULL, 'O3'),
        if(NOT isnan(sent_no2), NULL, 'NO2'),
        if(NOT isnan(sent_so2), NULL, 'SO2'),
        if(NOT isnan(sent_humidity), NULL, 'humidity'),
        if(NOT isnan(sent_temperature), NULL, 'temperature')) AS filled,
    if(NOT isnan(sent_co), sent_co, 0)::float AS data_co,
    if(NOT isnan(sent_o3), sent_o3, 0)::float AS data_o3,
    if(NOT isnan(sent_no2), sent_no2, 0)::float AS data_no2,
    if(NOT isnan(sent_so2), sent_so2, 0)::float AS data_so2,
    if(NOT isnan(sent_humidity), sent_humidity, 0)::float AS humidity,
    if(NOT isnan(sent_temperature), sent_temperature, 0)::float AS temp
FROM parsed_messages
