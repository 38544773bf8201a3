SELECT codigoine, varcd, dataset, arg_max_null(concelho, first_line) AS concelho,
    concat(
        'https://stats.example/indicador?op=2&varcd=', varcd,
        '&lang=PT&Dim2=', replace(url_encode(codigoine), '%20', '+')
    ) AS url
FROM (SELECT codigoine, concelho, min(line_no) AS first_line FROM parishes GROUP BY ALL)
JOIN (
    VALUES ('0011638', 'populacao_idade_sexo'), ('0012582', 'edificios'),
        ('0011697', 'populacao_escolaridade')
) AS indicators (varcd, dataset) ON codigoine IS NOT NULL
GROUP BY codigoine, varcd, dataset
