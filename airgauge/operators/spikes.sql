-- Pollutant values far from their sensor's median of the day.
WITH observations AS (
    SELECT sensor_id, entry_uid, date_time, unnest(['CO', 'O3', 'NO2', 'SO2']) AS pollutant,
        unnest([data_co, data_o3, data_no2, data_so2]) AS observed
    FROM (SELECT DISTINCT * FROM iot_data WHERE sensor_id IS NOT NULL)
), centred AS (
    SELECT *, quantile_disc(observed::double, 0.5) OVER (PARTITION BY sensor_id, date_time::date, pollutant)
        AS day_median
    FROM observations WHERE observed <> 0
)
SELECT *, quantile_disc(abs(observed::double - day_median), 0.5) OVER same_day AS day_mad
FROM centred
WINDOW same_day AS (PARTITION BY sensor_id, date_time::date, pollutant)
QUALIFY count(*) OVER same_day >= 10 AND day_mad > 0 AND abs(observed::double - day_median) > 10 * day_mad
