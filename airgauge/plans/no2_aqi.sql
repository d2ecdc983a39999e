-- uses: scored_hours
SELECT sensor_id, hour_start, max_no2 AS concentration, no2_aqi FROM scored_hours
