WITH RECURSIVE links AS (
    SELECT DISTINCT latitude, longitude, lat, lon FROM nearby_points
    WHERE origin <> 'block' AND distance_m <= 25
),
reached AS (
    SELECT origin, point_id, lat, lon FROM located_points WHERE origin <> 'block'
    UNION
    SELECT origin, point_id, links.lat, links.lon
    FROM reached JOIN links ON latitude = reached.lat AND longitude = reached.lon
)
SELECT reached.origin, reached.point_id,
    first(member.origin ORDER BY member.origin <> 'council') AS site_origin,
    first(member.point_id ORDER BY member.origin <> 'council', member.point_id) AS site_id,
    count(*) AS site_points
FROM reached JOIN located_points AS member USING (lat, lon)
WHERE member.origin <> 'block'
GROUP BY ALL
