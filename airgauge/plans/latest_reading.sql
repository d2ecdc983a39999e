SELECT * FROM iot_data
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY date_time DESC, entry_uid DESC) = 1
