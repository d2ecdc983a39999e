-- Both directions of every pair of stations at most 2 km apart.
SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b,
    2 * 6371 * asin(sqrt(sin(radians(a.latitude - b.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(a.longitude - b.longitude) / 2) ^ 2)) AS distance_km
FROM stations a JOIN stations b ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
WHERE a.sensor_id <> b.sensor_id AND distance_km <= 2
