-- uses: scored_hours
SELECT sensor_id, hour_start, lookback_o3 AS concentration, o3_aqi FROM scored_hours
