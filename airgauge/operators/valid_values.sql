-- One row per stored reading and valid value; `rank` is the measure's place in the usual order.
SELECT sensor_id, entry_uid, date_time, date_trunc('hour', date_time) AS hour_start, measure, rank, value
FROM (
    SELECT sensor_id, entry_uid, date_time, unnest(range(6)) AS rank,
        unnest(['CO', 'O3', 'NO2', 'SO2', 'humidity', 'temperature']) AS measure,
        unnest([data_co, data_o3, data_no2, data_so2, humidity, temp]) AS value
    FROM iot_data
) JOIN measure_limits USING (measure)
WHERE value <> 0 AND value::double BETWEEN valid_min AND valid_max
