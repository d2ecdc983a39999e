SELECT sensor_id, fresh_uid AS entry_uid, date_time, stored_uid, fresh_uid = stored_uid AS intact
FROM (
    SELECT sensor_id, date_time, entry_uid AS stored_uid,
        sha256(concat_ws('_', sensor_id || '_' || strftime(date_time, '%d%m%Y.%H%M%S'),
            array_to_string(list_transform([data_co, data_o3, data_no2, data_so2, humidity, temp], lambda x:
                CASE WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
                     WHEN x = 0 OR (abs(x::double) >= 1e-3 AND abs(x::double) < 1e7) THEN x::varchar
                     ELSE regexp_replace(printf('%.8e', x::varchar::double), '(\.\d+?)0*e\+?(-?)0*', '\1E\2')
                END), '_'))) AS fresh_uid
    FROM iot_data
)
