-- uses: lookback_rollup
SELECT sensor_id, hour_start, max_co, max_o3, max_co_8hrs, max_o3_8hrs FROM lookback_rollup
