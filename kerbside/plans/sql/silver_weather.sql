SELECT read_at::DATE AS data_referencia, concelho,
    temperatura_c, chuva_mm, vento_kmh, umidade_relativa
FROM timed_weather
