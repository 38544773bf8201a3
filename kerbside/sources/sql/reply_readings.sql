SELECT unnest(times) AS datetime, unnest(temperatures) AS temperatura_c, unnest(rains) AS chuva_mm,
    unnest(winds) AS vento_kmh, unnest(humidities) AS umidade_relativa,
    request_key AS concelho, reply_id, unnest(range(len(times))) AS position
FROM even_series
