SELECT point.objectid AS id_cml, tprs_desc AS tipo_ecoponto, top_mod_1 AS morada,
    fre_ab AS nome_freguesia_original,
    lower(strip_accents(trim(fre_ab))) AS freguesia_join_key,
    point.y AS latitude, point.x AS longitude,
    try_cast(round_even(contentor_total_litros, 0) AS INTEGER) AS capacidade_litros,
    contentor_residuo AS tipo_residuo_contentor
FROM council_points AS point
LEFT JOIN route_containers USING (cod_sig)
