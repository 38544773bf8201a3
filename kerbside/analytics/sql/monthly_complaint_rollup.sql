SELECT date_trunc('month', data_ocorrencia)::DATE AS month_start,
    ['all', 'district', 'municipality', 'parish'][depth + 1] AS geo_level,
    if(depth >= 1, distrito, NULL) AS distrito, if(depth >= 2, concelho, NULL) AS concelho,
    if(depth >= 3, parish.freguesia, NULL) AS freguesia, count(*) AS total_queixas,
    count(*) FILTER (is_pedido_recolha = 1) AS queixas_recolha,
    count(*) FILTER (is_pragas = 1) AS queixas_pragas
FROM silver_incidents
JOIN silver_geography AS parish ON freguesia_norm = freguesia_join_key, range(4) AS levels (depth)
WHERE data_ocorrencia IS NOT NULL
GROUP BY ALL
