-- uses: valid_values
SELECT site_type, isodow(hour_start) >= 6 AS weekend, hour(hour_start)::int AS hour_of_day, measure AS pollutant,
    count(*) AS sensor_hours, avg(level) AS mean_level, max(level) AS max_level
FROM (
    SELECT sensor_id, hour_start, measure, avg(value) AS level
    FROM valid_values WHERE sensor_id IS NOT NULL AND rank < 4 GROUP BY ALL
) LEFT JOIN stations USING (sensor_id)
GROUP BY ALL
