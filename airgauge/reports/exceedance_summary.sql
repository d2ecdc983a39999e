-- uses: valid_values
WITH days AS (
    SELECT sensor_id, measure AS pollutant, count(DISTINCT hour_start) AS hours, max(value) AS peak,
        count(DISTINCT hour_start) FILTER (
            value::double > CASE measure WHEN 'CO' THEN 9.4e0 WHEN 'O3' THEN 0.07e0 WHEN 'NO2' THEN 100 ELSE 75 END
        ) AS exceeding
    FROM valid_values WHERE sensor_id IS NOT NULL AND rank < 4 GROUP BY sensor_id, measure, date_time::date
)
SELECT sensor_id, pollutant, sum(hours)::bigint AS hours_measured, sum(exceeding)::bigint AS hours_over,
    count(*) FILTER (exceeding > 0) AS days_over, max(peak) AS highest,
    list(peak ORDER BY peak DESC)[4] AS fourth_highest
FROM days GROUP BY ALL
