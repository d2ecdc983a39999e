-- The stored scores with one row per sensor and hour.
SELECT * REPLACE (general_aqi::int AS general_aqi),
    count(*) OVER pair AS stored_rows, count(DISTINCT entry_uid) OVER pair AS versions
FROM processed_history
WHERE sensor_id IS NOT NULL AND measure_window_end IS NOT NULL
WINDOW pair AS (PARTITION BY sensor_id, measure_window_end)
QUALIFY row_number() OVER (pair ORDER BY general_aqi::int DESC, entry_uid) = 1
