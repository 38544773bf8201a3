-- Empty text lands as null, so an empty type drops a complaint and an empty code matches nothing.
SELECT *, NULL::VARCHAR AS failure
FROM (
    SELECT 'silver_dim_geografia' AS table_name, count(nullif(codigoine, '')) AS row_count
    FROM silver_geography
    UNION ALL SELECT 'silver_fact_ocorrencias', count(nullif(tipo, '')) FROM silver_incidents
    UNION ALL SELECT 'silver_fact_meteo', count(*) FROM silver_weather
    UNION ALL SELECT 'silver_dim_circuitos_recolha', count(*) FROM silver_collection_routes
    UNION ALL SELECT 'silver_dim_ecopontos_osm', count(*) FROM silver_community_points
    UNION ALL SELECT 'silver_dim_ecopontos_cml', count(*)
    FROM council_points AS point
    LEFT JOIN route_containers AS container ON container.cod_sig = nullif(point.cod_sig, '')
)
