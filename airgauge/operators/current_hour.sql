-- The clock hour of the newest stored reading.
SELECT date_trunc('hour', max(date_time)) FROM iot_data
