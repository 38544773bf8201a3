SELECT freguesia_join_key, count(objectid) AS official_points, count(osm_id) AS community_points,
    count(*) FILTER (unofficial) AS unofficial_points,
    count(*) FILTER (recicla_vidro) AS glass_points,
    count(*) FILTER (recicla_papel) AS paper_points,
    count(*) FILTER (recicla_plastico) AS plastic_points
FROM (
    SELECT lower(strip_accents(trim(fre_ab))) AS freguesia_join_key, objectid FROM council_points
    UNION ALL BY NAME
    SELECT freguesia_join_key, osm_id, unofficial, recicla_vidro, recicla_papel, recicla_plastico
    FROM silver_community_points
    JOIN reverse_geocode_community_points USING (osm_id)
    LEFT JOIN match_community_to_official USING (osm_id)
)
WHERE freguesia_join_key IS NOT NULL
GROUP BY ALL
