SELECT circuito_codigo AS id_circuito, circuito_residuo AS tipo_residuo,
    circuito_regra AS frequencia_texto, circuito_periodicidade AS periodicidade_desc,
    circuito_hora_inicio AS horario_coleta, lower(trim(circuito_regra)) AS frequencia_norm,
    CASE
        WHEN contains(lower(periodicidade_desc), 'diário') THEN 'Diario'
        WHEN contains(frequencia_norm, '2ª') THEN 'Dias Uteis'
        WHEN regexp_matches(frequencia_norm, 'domingo|sábado') THEN 'Fim de Semana'
        ELSE 'Outros'
    END AS periodicidade_categoria
FROM route_containers
