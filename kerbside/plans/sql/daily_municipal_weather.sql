SELECT read_at::DATE AS data_referencia, concelho_norm, avg(temperatura_c) AS temp_media,
    max(temperatura_c) AS temp_max, sum(chuva_mm) AS precipitacao_total_mm
FROM timed_weather
GROUP BY ALL
