SELECT circuito_codigo AS id_circuito, count(*) AS container_rows, count(DISTINCT cod_sig) AS stops,
    count(DISTINCT lower(strip_accents(trim(ponto_recolha_freguesia)))) AS parishes_served,
    coalesce(sum(contentor_total_litros), 0) AS total_litres,
    (
        SELECT periodicidade_categoria FROM silver_collection_routes AS route
        WHERE route.id_circuito = circuito_codigo
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS main_category
FROM route_containers
WHERE circuito_codigo IS NOT NULL
GROUP BY circuito_codigo
