SELECT layer_url, fields['objectid']::BIGINT AS objectid, fields['cod_sig'] AS cod_sig,
    fields['circuito_codigo'] AS circuito_codigo, fields['circuito_residuo'] AS circuito_residuo,
    fields['circuito_regra'] AS circuito_regra,
    fields['circuito_periodicidade'] AS circuito_periodicidade,
    fields['circuito_hora_inicio'] AS circuito_hora_inicio,
    fields['contentor_residuo'] AS contentor_residuo,
    fields['contentor_total_litros']::DOUBLE AS contentor_total_litros,
    fields['x']::DOUBLE AS x, fields['y']::DOUBLE AS y
FROM landed_features
WHERE kind = 'routes'
