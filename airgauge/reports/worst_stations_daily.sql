-- uses: scored_hours
SELECT region, reading_date,
    row_number() OVER (PARTITION BY region, reading_date ORDER BY bad_hours DESC, max_aqi DESC, sensor_id)::int
        AS place,
    sensor_id, bad_hours, max_aqi
FROM (
    SELECT region, hour_start::date AS reading_date, sensor_id,
        count_if(aqi > 100)::int AS bad_hours, max(aqi) AS max_aqi
    FROM scored_hours JOIN stations USING (sensor_id) GROUP BY ALL
)
WHERE bad_hours > 0 QUALIFY place <= 10
