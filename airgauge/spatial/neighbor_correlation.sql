-- uses: valid_values, station_links
WITH hours AS (SELECT sensor_id, hour_start, avg(value) AS level FROM valid_values WHERE measure = 'NO2' GROUP BY ALL)
SELECT sensor_a, sensor_b, distance_km, count(*) AS shared_hours,
    if(min(a.level) < max(a.level) AND min(b.level) < max(b.level), corr(a.level, b.level), NULL) AS correlation,
    avg(abs(a.level - b.level)) AS mean_abs_difference
FROM station_links
JOIN hours a ON a.sensor_id = sensor_a
JOIN hours b ON b.sensor_id = sensor_b AND b.hour_start = a.hour_start
WHERE sensor_a < sensor_b
GROUP BY ALL HAVING count(*) >= 24
