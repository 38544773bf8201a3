WITH filed AS (
    SELECT concelho_norm, data_ocorrencia::DATE AS data_referencia, is_pragas
    FROM silver_incidents JOIN municipal_parishes USING (freguesia_join_key)
)
SELECT concelho_norm, data_referencia, is_fim_de_semana, count(is_pragas) AS complaints,
    count(*) FILTER (is_pragas = 1) AS pest_complaints,
    temp_media, temp_max, precipitacao_total_mm
FROM (SELECT DISTINCT concelho_norm FROM municipal_parishes)
JOIN reporting_days ON true
LEFT JOIN filed USING (concelho_norm, data_referencia)
LEFT JOIN daily_municipal_weather USING (concelho_norm, data_referencia)
GROUP BY ALL
