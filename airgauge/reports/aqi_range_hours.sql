-- uses: scored_hours
SELECT sensor_id,
    CASE WHEN aqi BETWEEN 1 AND 49 THEN 1 WHEN aqi BETWEEN 52 AND 99 THEN 2
         WHEN aqi BETWEEN 102 AND 149 THEN 3 WHEN aqi BETWEEN 152 AND 199 THEN 4
         WHEN aqi BETWEEN 202 AND 249 THEN 5 WHEN aqi >= 252 THEN 6 END AS aqi_range,
    CASE aqi WHEN coalesce(no2_aqi, 0) THEN 'NO2' WHEN coalesce(so2_aqi, 0) THEN 'SO2'
             WHEN coalesce(co_aqi, 0) THEN 'CO' ELSE 'O3' END AS pollutant,
    count(*) AS hours, count(*) / sum(count(*)) OVER (PARTITION BY sensor_id) AS share
FROM scored_hours GROUP BY sensor_id, aqi_range, pollutant
