-- uses: valid_values
WITH measured AS (
    SELECT sensor_id, date_trunc('hour', date_time) AS hour_start, measure AS pollutant, avg(value::double) AS level
    FROM valid_values GROUP BY ALL
), issued AS (
    SELECT DISTINCT sensor_id, hour_start,
        unnest(['CO', 'O3', 'NO2', 'SO2']) AS pollutant, unnest([ref_co, ref_o3, ref_no2, ref_so2]) AS value
    FROM analyzer_hours WHERE quality_flag = 'ok'
), truth AS (
    SELECT sensor_id, hour_start, pollutant, avg(value) AS true_level FROM issued WHERE value IS NOT NULL GROUP BY ALL
)
SELECT sensor_id, pollutant, count(*) AS hours,
    avg(level - true_level) AS mean_error, sqrt(avg((level - true_level) ^ 2)) AS rmse,
    nullif(regr_slope(level, true_level), 'NaN') AS gain,
    nullif(regr_intercept(level, true_level), 'NaN') AS zero_offset,
    nullif(corr(level, true_level), 'NaN') AS correlation
FROM measured JOIN truth USING (sensor_id, hour_start, pollutant)
GROUP BY ALL HAVING hours >= 24
