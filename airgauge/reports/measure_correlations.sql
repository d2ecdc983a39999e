-- uses: valid_values
WITH once AS (SELECT DISTINCT * FROM valid_values)
SELECT sensor_id, a.measure AS measure_a, b.measure AS measure_b, count(*) AS readings,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM once a JOIN once b USING (sensor_id, entry_uid, date_time)
WHERE a.rank < b.rank
GROUP BY ALL HAVING count(*) >= 3
