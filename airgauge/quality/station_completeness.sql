-- uses: valid_values
WITH calendar AS (
    SELECT sensor_id, installed_at,
        unnest((SELECT generate_series(min(date_time)::date, max(date_time)::date, INTERVAL 1 DAY) FROM iot_data))::date
            AS reading_date
    FROM stations
), seen AS (
    SELECT sensor_id, hour_start, measure FROM valid_values
    UNION SELECT sensor_id, date_trunc('hour', date_time), 'any' FROM iot_data
), counted AS (
    SELECT sensor_id, reading_date, count(*) FILTER (measure = 'any')::int AS hours_reported,
        count(*) FILTER (measure = 'CO')::int AS co_hours, count(*) FILTER (measure = 'O3')::int AS o3_hours,
        count(*) FILTER (measure = 'NO2')::int AS no2_hours, count(*) FILTER (measure = 'SO2')::int AS so2_hours
    FROM calendar LEFT JOIN (SELECT *, hour_start::date AS reading_date FROM seen) USING (sensor_id, reading_date)
    WHERE installed_at IS NULL OR reading_date >= installed_at::date
    GROUP BY ALL
)
SELECT *, least(co_hours, o3_hours, no2_hours, so2_hours) >= 18 AS complete FROM counted
