SELECT data_referencia, concelho, freguesia, total_queixas_diarias - late AS queixas_before,
    total_queixas_diarias, queixas_recolha, queixas_pragas
FROM gold_daily_analysis
JOIN (
    SELECT filed_at::DATE AS day, lower(strip_accents(trim(freguesia))) AS name_key, count(*) AS late
    FROM dated_incidents
    WHERE tipo IS NOT NULL AND loaded_on > DATE '2025-12-15'
    GROUP BY ALL
) ON day = data_referencia AND name_key = lower(strip_accents(trim(freguesia)))
