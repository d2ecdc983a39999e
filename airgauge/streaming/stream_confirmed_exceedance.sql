-- uses: decoded_messages
WITH peaks AS (
    SELECT DISTINCT message_id, sensor_id, district, date_time, data_no2
    FROM decoded_messages JOIN stations USING (sensor_id) JOIN measure_limits ON measure = 'NO2'
    WHERE clock = 'arrival' AND district IS NOT NULL
        AND data_no2 > 100 AND data_no2::double BETWEEN valid_min AND valid_max
)
SELECT peak.*, count(DISTINCT other.sensor_id)::int AS witnesses, count(other.sensor_id) > 0 AS confirmed
FROM peaks peak
LEFT JOIN peaks other ON other.district = peak.district AND other.sensor_id <> peak.sensor_id
    AND other.date_time BETWEEN peak.date_time - INTERVAL 30 MINUTE AND peak.date_time + INTERVAL 30 MINUTE
GROUP BY ALL
