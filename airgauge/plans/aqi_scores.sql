-- uses: scored_hours
SELECT sensor_id, hour_start, no2_aqi, so2_aqi, co_aqi, o3_aqi FROM scored_hours
