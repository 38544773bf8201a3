WITH places AS (
    SELECT latitude, longitude, sum(complaints)::BIGINT AS complaints
    FROM complaint_locations
    GROUP BY ALL
),
supply AS (
    SELECT latitude, longitude, point_id, distance_m,
        (SELECT sum(capacidade_litros) FROM silver_council_points WHERE id_cml = point_id) AS litres
    FROM nearby_points
    WHERE origin = 'council' AND distance_m <= 300
)
SELECT latitude, longitude, complaints, count(point_id) AS points_nearby,
    coalesce(sum(litres), 0)::BIGINT AS litres_nearby, min(distance_m) AS nearest_m
FROM places LEFT JOIN supply USING (latitude, longitude)
GROUP BY ALL
