-- Official points, community points and city blocks with usable coordinates, in degrees.
SELECT *
FROM (
    SELECT 'council' AS origin, objectid AS point_id,
        degrees(atan(sinh(y / 6378137))) AS lat, degrees(x / 6378137) AS lon
    FROM council_points
    UNION ALL SELECT 'community', osm_id, lat, lon FROM map_nodes
    UNION ALL SELECT DISTINCT 'block', NULL, latitude_subseccao, longitude_subseccao FROM incidents
)
WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180
