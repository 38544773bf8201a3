SELECT read_at::DATE AS data_referencia, concelho_norm, count(*) AS readings,
    avg(temperatura_c) AS temp_media, max(temperatura_c) AS temp_max,
    sum(chuva_mm) AS precipitacao_total_mm
FROM (SELECT DISTINCT * EXCLUDE (concelho, loaded_on) FROM timed_weather)
WHERE read_at IS NOT NULL AND concelho_norm IS NOT NULL
GROUP BY ALL
