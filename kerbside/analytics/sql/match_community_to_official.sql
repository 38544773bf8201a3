SELECT DISTINCT ON (node.point_id) node.point_id AS osm_id, near.point_id AS id_cml, distance_m,
    near.point_id IS NULL AS unofficial
FROM located_points AS node
LEFT JOIN nearby_points AS near
    ON (latitude, longitude) = (node.lat, node.lon) AND near.origin = 'council' AND distance_m <= 50
WHERE node.origin = 'community'
ORDER BY distance_m, near.point_id
