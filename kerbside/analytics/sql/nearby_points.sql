-- Each place (latitude, longitude) of any origin with every located point within a kilometre.
SELECT place.*, point.*,
    2 * 6371000 * asin(sqrt(least(1,
        sin(radians(lat - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ** 2
    ))) AS distance_m
FROM (SELECT DISTINCT lat AS latitude, lon AS longitude FROM located_points) AS place
JOIN located_points AS point ON lat BETWEEN latitude - 0.01 AND latitude + 0.01
WHERE distance_m <= 1000
