-- Candidate cells are listed for stations that are not near a pole or the date line.
-- uses: scored_hours
WITH cells AS (
    SELECT *, (floor(longitude * 100) + unnest(range(-10, 11)))::int AS cell_col
    FROM (SELECT *, (floor(latitude * 100) + unnest(range(-3, 4)))::int AS cell_row FROM stations)
), reached AS (
    SELECT sensor_id, cell_row, cell_col,
        2 * 6371 * asin(sqrt(sin(radians(latitude - (cell_row + 0.5e0) / 100) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians((cell_row + 0.5e0) / 100))
            * sin(radians(longitude - (cell_col + 0.5e0) / 100) / 2) ^ 2)) AS km
    FROM cells
)
SELECT hour_start, cell_row, cell_col, count(*)::int AS sensors,
    sum(aqi / greatest(km, 0.1) ^ 2) / sum(1 / greatest(km, 0.1) ^ 2) AS aqi
FROM scored_hours JOIN reached USING (sensor_id)
WHERE km <= 2
GROUP BY ALL
