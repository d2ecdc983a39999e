-- uses: scored_hours
SELECT sensor_id, hour_start, lookback_co AS concentration, co_aqi FROM scored_hours
