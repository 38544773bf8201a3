WITH blocks AS (
    SELECT DISTINCT ON (lat, lon) latitude_subseccao AS lat, longitude_subseccao AS lon,
        lower(strip_accents(trim(freguesia))) AS freguesia_join_key
    FROM incidents
    WHERE freguesia IS NOT NULL
    GROUP BY lat, lon, freguesia_join_key
    ORDER BY count(*) DESC, freguesia_join_key
)
SELECT DISTINCT ON (osm_id) osm_id, freguesia_join_key, distance_m
FROM map_nodes AS node
LEFT JOIN (SELECT * FROM nearby_points JOIN blocks USING (lat, lon))
    ON latitude = node.lat AND longitude = node.lon
ORDER BY distance_m, freguesia_join_key
