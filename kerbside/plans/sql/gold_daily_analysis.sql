WITH parish_days AS (
    SELECT *, freguesia_norm AS freguesia_join_key, data_referencia AS data_ref,
        lower(strip_accents(trim(concelho))) AS concelho_norm
    FROM silver_geography
    JOIN reporting_days ON true
)
SELECT data_referencia, dia_semana, is_fim_de_semana, concelho, freguesia,
    populacao_residente_distrito,
    ifnull(num_ecopontos_cml, 0) AS num_ecopontos,
    ifnull(capacidade_total_litros, 0) AS capacidade_instalada_litros,
    (populacao_residente_distrito / num_ecopontos_cml)::FLOAT AS ratio_hab_por_ecoponto,
    ifnull(total_queixas, 0) AS total_queixas_diarias,
    ifnull(total_pedidos_recolha, 0) AS queixas_recolha,
    ifnull(total_queixas_pragas, 0) AS queixas_pragas,
    temp_media, precipitacao_total_mm
FROM parish_days
LEFT JOIN parish_capacity USING (freguesia_join_key)
LEFT JOIN daily_parish_incidents USING (data_ref, freguesia_join_key)
LEFT JOIN daily_municipal_weather USING (data_referencia, concelho_norm)
