WITH service AS (
    SELECT lower(strip_accents(trim(ponto_recolha_freguesia))) AS freguesia_norm, weekday_no,
        sum(contentor_total_litros) AS litres, count(DISTINCT id_circuito) AS routes
    FROM route_containers JOIN route_weekday_schedule USING (objectid)
    GROUP BY ALL
),
demand AS (
    SELECT freguesia_join_key AS freguesia_norm, isodow(data_ocorrencia) AS weekday_no,
        count(*) AS complaints, count(*) FILTER (is_pedido_recolha = 1) AS requests
    FROM silver_incidents
    GROUP BY ALL
)
SELECT freguesia_norm, weekday_no::INTEGER AS weekday_no, ifnull(litres, 0) AS scheduled_litres,
    ifnull(routes, 0) AS routes, ifnull(complaints, 0) AS complaints,
    ifnull(requests, 0) AS collection_requests
FROM (SELECT DISTINCT freguesia_norm, unnest(range(1, 8)) AS weekday_no FROM silver_geography)
LEFT JOIN service USING (freguesia_norm, weekday_no)
LEFT JOIN demand USING (freguesia_norm, weekday_no)
WHERE freguesia_norm IS NOT NULL
