-- uses: valid_values
WITH levels AS (
    SELECT sensor_id, district, date_time::date AS day, avg(value) AS level
    FROM valid_values JOIN stations USING (sensor_id)
    WHERE measure = 'NO2' AND district IS NOT NULL GROUP BY ALL
), excesses AS (
    SELECT *, level - median(level) OVER same_day AS excess FROM levels
    WINDOW same_day AS (PARTITION BY district, day) QUALIFY count(*) OVER same_day >= 3
), slopes AS (
    SELECT sensor_id, median((b.excess - a.excess) / (b.day - a.day)) AS drift_per_day
    FROM excesses a JOIN excesses b USING (sensor_id) WHERE a.day < b.day GROUP BY sensor_id
)
SELECT sensor_id, district, count(*)::int AS days, median(excess) AS median_excess, drift_per_day
FROM excesses JOIN slopes USING (sensor_id) GROUP BY ALL HAVING count(*) >= 3
