-- uses: frozen_runs, spikes, scored_hours
WITH stuck_values AS (
    SELECT measure, unnest(members) AS member FROM frozen_runs
), flagged AS (
    SELECT r.sensor_id, r.date_time, date_trunc('hour', r.date_time) AS hour_start, r.pollutant, value, CASE
        WHEN coalesce(value, 0) = 0 THEN 'missing'
        WHEN value::double NOT BETWEEN valid_min AND valid_max THEN 'out_of_range'
        WHEN member IS NOT NULL THEN 'stuck'
        WHEN observed IS NOT NULL THEN 'spike'
        ELSE 'kept' END AS flag
    FROM (
        SELECT *, unnest(['CO', 'O3', 'NO2', 'SO2']) AS pollutant, unnest([data_co, data_o3, data_no2, data_so2]) AS value
        FROM (SELECT DISTINCT * FROM iot_data WHERE sensor_id IS NOT NULL)
    ) r
    JOIN measure_limits ON measure_limits.measure = r.pollutant
    LEFT JOIN spikes USING (entry_uid, date_time, pollutant)
    LEFT JOIN stuck_values ON stuck_values.measure = r.pollutant AND member = (r.entry_uid, r.date_time)
), hours AS (
    SELECT sensor_id, hour_start, count(*) FILTER (flag = 'missing') AS missing,
        count(*) FILTER (flag = 'out_of_range') AS out_of_range, count(*) FILTER (flag = 'stuck') AS stuck,
        count(*) FILTER (flag = 'spike') AS spike, count(*) FILTER (flag = 'kept') AS kept
    FROM flagged GROUP BY ALL
), peaks AS (
    SELECT sensor_id, hours.hour_start, pollutant, max(value) AS value
    FROM hours JOIN flagged USING (sensor_id)
    WHERE flag = 'kept' AND date_time > hours.hour_start - INTERVAL 10 HOUR AND flagged.hour_start <= hours.hour_start
        AND (pollutant IN ('CO', 'O3') OR flagged.hour_start = hours.hour_start)
    GROUP BY ALL
)
SELECT hours.*, raw.aqi AS raw_aqi,
    max(score) FILTER (pollutant = 'CO') AS co_aqi, max(score) FILTER (pollutant = 'SO2') AS so2_aqi,
    max(score) FILTER (pollutant = 'NO2') AS no2_aqi, max(score) FILTER (pollutant = 'O3') AS o3_aqi,
    max(score) AS validated_aqi
FROM hours
JOIN scored_hours raw USING (sensor_id, hour_start)
LEFT JOIN peaks USING (sensor_id, hour_start)
LEFT JOIN (FROM stored_value_scores WHERE scheme = 'legacy') USING (pollutant, value)
GROUP BY ALL
