-- uses: scored_hours
SELECT sensor_id, hour_start, aqi AS general_aqi,
    CASE WHEN aqi BETWEEN 1 AND 49 THEN 1 WHEN aqi BETWEEN 52 AND 99 THEN 2
         WHEN aqi BETWEEN 102 AND 149 THEN 3 WHEN aqi BETWEEN 152 AND 199 THEN 4
         WHEN aqi BETWEEN 202 AND 249 THEN 5 WHEN aqi >= 252 THEN 6 END AS aqi_range
FROM scored_hours
