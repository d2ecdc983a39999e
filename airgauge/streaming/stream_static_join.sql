-- uses: decoded_messages, score_rows, current_hour
SELECT scored.* REPLACE (
    coalesce(general_aqi, 0) AS general_aqi,
    coalesce(entry_uid, sha256(coalesce(heard.sensor_id, ''))) AS entry_uid,
    heard.sensor_id AS sensor_id)
FROM (
    SELECT DISTINCT sensor_id FROM decoded_messages
    WHERE clock = 'arrival' AND date_trunc('hour', date_time) = (FROM current_hour)
) heard
LEFT JOIN (FROM score_rows WHERE measure_window_end = (FROM current_hour)) scored
    ON scored.sensor_id = heard.sensor_id
