-- uses: scored_hours
WITH days AS (
    SELECT sensor_id, hour_start::date AS reading_date, count(*)::int AS hours, max(aqi) AS max_aqi,
        avg(aqi) AS mean_aqi, first(hour_start ORDER BY aqi DESC, hour_start) AS peak_hour
    FROM scored_hours GROUP BY ALL
)
SELECT days.*, days.max_aqi::bigint - eve.max_aqi AS aqi_change
FROM days LEFT JOIN days eve ON eve.sensor_id = days.sensor_id AND eve.reading_date = days.reading_date - 1
