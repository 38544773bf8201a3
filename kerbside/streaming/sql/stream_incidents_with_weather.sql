WITH filed AS (
    SELECT concelho_norm, data_ocorrencia::DATE AS data_referencia, count(*) AS complaints
    FROM silver_incidents JOIN municipal_parishes USING (freguesia_join_key)
    GROUP BY ALL
),
measured AS (
    SELECT concelho_norm, read_at::DATE AS data_referencia, count(*) AS weather_rows,
        avg(temperatura_c) AS temp_media, sum(chuva_mm) AS precipitacao_total_mm
    FROM timed_weather SEMI JOIN municipal_parishes USING (concelho_norm)
    GROUP BY ALL
)
SELECT * REPLACE (ifnull(complaints, 0) AS complaints, ifnull(weather_rows, 0) AS weather_rows)
FROM filed FULL JOIN measured USING (concelho_norm, data_referencia)
WHERE data_referencia IS NOT NULL
