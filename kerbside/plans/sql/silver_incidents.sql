SELECT filed_at AS data_ocorrencia, tipo, freguesia,
    latitude_subseccao AS latitude, longitude_subseccao AS longitude,
    lower(strip_accents(trim(freguesia))) AS freguesia_join_key,
    contains(lower(tipo), 'recolha')::INTEGER AS is_pedido_recolha,
    regexp_matches(lower(tipo), 'pragas|doenças')::INTEGER AS is_pragas
FROM dated_incidents
WHERE tipo IS NOT NULL
