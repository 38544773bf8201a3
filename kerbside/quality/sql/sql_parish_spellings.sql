SELECT source_table, spelling, lower(strip_accents(trim(spelling))) AS name_key,
    count(*) AS row_count,
    bool_or(source_table = 'parishes') OVER (PARTITION BY name_key) AS listed
FROM (
    SELECT 'parishes' AS source_table, freguesia AS spelling FROM parishes
    UNION ALL SELECT 'incidents', freguesia FROM incidents
    UNION ALL SELECT 'council_points', fre_ab FROM council_points
    UNION ALL SELECT 'route_containers', ponto_recolha_freguesia FROM route_containers
)
WHERE spelling IS NOT NULL
GROUP BY source_table, spelling
