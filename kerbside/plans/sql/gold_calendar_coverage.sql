SELECT data_referencia, dia_semana, month(data_referencia) AS mes, year(data_referencia) AS ano,
    is_fim_de_semana,
    (SELECT count(*) FROM silver_incidents WHERE data_ocorrencia::DATE = data_referencia)
        AS incident_rows,
    (SELECT count(*) FROM timed_weather WHERE read_at::DATE = data_referencia) AS weather_rows
FROM reporting_days
