-- uses: scored_hours
SELECT sensor_id, hour_start, max_so2 AS concentration, so2_aqi FROM scored_hours
