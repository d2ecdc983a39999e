-- uses: hour_lookbacks
SELECT sensor_id, hour_start, max_co, max_o3, lookback_co, lookback_o3 FROM hour_lookbacks
