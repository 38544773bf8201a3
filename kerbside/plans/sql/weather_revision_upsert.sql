SELECT DISTINCT ON (concelho_norm, read_at)
    concelho_norm, read_at AS hour_start,
    temperatura_c, chuva_mm, vento_kmh, umidade_relativa, loaded_on
FROM timed_weather
WHERE concelho_norm IS NOT NULL AND read_at IS NOT NULL
ORDER BY loaded_on DESC, temperatura_c DESC NULLS LAST, chuva_mm DESC NULLS LAST,
    vento_kmh DESC NULLS LAST, umidade_relativa DESC NULLS LAST
