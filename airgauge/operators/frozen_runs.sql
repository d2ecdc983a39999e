-- Long runs of one value in a channel, with the readings that are their members.
-- uses: valid_values
SELECT sensor_id, measure, min(date_time) AS first_time, max(date_time) AS last_time, value AS stuck_value,
    count(*) AS readings, list((entry_uid, date_time)) AS members
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, measure ORDER BY date_time, entry_uid)
        - row_number() OVER (PARTITION BY sensor_id, measure, value ORDER BY date_time, entry_uid) AS run
    FROM (SELECT DISTINCT * FROM valid_values WHERE sensor_id IS NOT NULL)
)
GROUP BY sensor_id, measure, value, run
HAVING count(*) >= 6 AND max(date_time) >= min(date_time) + INTERVAL 3 HOUR
