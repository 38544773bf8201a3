SELECT DISTINCT ON (concelho, datetime)
    concelho, datetime, temperatura_c, chuva_mm, vento_kmh, umidade_relativa, reply_id
FROM reply_readings
WHERE datetime IS NOT NULL
ORDER BY reply_id DESC, position DESC
