-- uses: scored_hours, current_hour
SELECT sensor_id, district, latitude, longitude, max(hour_start) AS as_of,
    arg_max(aqi, hour_start) FILTER (aqi IS NOT NULL) AS current_aqi, list(aqi ORDER BY hour_start) AS aqi_24h
FROM (SELECT *, (FROM current_hour) - to_hours(unnest(range(24))) AS hour_start FROM stations)
LEFT JOIN scored_hours USING (sensor_id, hour_start)
GROUP BY ALL
