-- uses: scored_hours
SELECT sensor_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*)::int AS hours,
    max(aqi) AS peak_aqi, avg(aqi) AS mean_aqi, first(hour_start ORDER BY aqi DESC, hour_start) AS peak_hour
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY sensor_id ORDER BY hour_start)) AS spell
    FROM scored_hours WHERE aqi > 100
)
GROUP BY sensor_id, spell HAVING count(*) >= 3
