WITH days AS (
    SELECT concelho_norm, data_referencia, round(precipitacao_total_mm, 1) >= 10 AS wet,
        count(*) FILTER (wet) OVER () AS wet_days, count(*) FILTER (NOT wet) OVER () AS other_days
    FROM municipal_daily_series
    WHERE precipitacao_total_mm IS NOT NULL
)
SELECT tipo, count(*) FILTER (wet) AS wet_complaints, count(*) FILTER (NOT wet) AS other_complaints,
    wet_days, other_days,
    wet_complaints / nullif(wet_days, 0) / (nullif(other_complaints, 0) / other_days) AS lift
FROM silver_incidents
JOIN municipal_parishes USING (freguesia_join_key)
JOIN days USING (concelho_norm)
WHERE data_referencia = data_ocorrencia::DATE
GROUP BY tipo, wet_days, other_days
