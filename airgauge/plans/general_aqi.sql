-- uses: scored_hours
SELECT sensor_id, hour_start, aqi AS general_aqi FROM scored_hours
