-- uses: scored_hours
SELECT hour_start, area_level, if(area_level = 'network', NULL, region) AS region,
    if(area_level = 'district', district, NULL) AS district,
    count(*) AS sensors, count(*) FILTER (aqi > 100) AS sensors_over_100,
    list(aqi ORDER BY aqi)[(count(*) + 1) // 2] AS median_aqi, max(aqi) AS max_aqi,
    first(sensor_id ORDER BY aqi DESC, sensor_id) AS worst_sensor
FROM (
    SELECT *, unnest(['district', 'region', 'network']) AS area_level
    FROM scored_hours LEFT JOIN stations USING (sensor_id)
)
GROUP BY 1, 2, 3, 4
