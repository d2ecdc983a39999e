-- uses: valid_values
SELECT sensor_id, measure AS pollutant, count(*) AS readings,
    list(value ORDER BY value)[ceil(50 * count(*) / 100)::bigint] AS p50,
    list(value ORDER BY value)[ceil(90 * count(*) / 100)::bigint] AS p90,
    list(value ORDER BY value)[ceil(98 * count(*) / 100)::bigint] AS p98
FROM (SELECT DISTINCT * FROM valid_values WHERE sensor_id IS NOT NULL AND rank < 4)
GROUP BY sensor_id, measure
