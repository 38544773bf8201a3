SELECT data_ocorrencia::DATE AS data_ref, freguesia_join_key, count(*) AS total_queixas,
    count(*) FILTER (is_pedido_recolha = 1) AS total_pedidos_recolha,
    count(*) FILTER (is_pragas = 1) AS total_queixas_pragas
FROM silver_incidents
GROUP BY ALL
