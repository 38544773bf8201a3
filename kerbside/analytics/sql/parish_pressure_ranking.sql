WITH months AS (
    SELECT date_trunc('month', data_ocorrencia)::DATE AS month_start,
        freguesia_join_key AS freguesia_norm, count(*) AS complaints,
        ifnull(capacidade_total_litros, 0) AS litres
    FROM silver_incidents LEFT JOIN parish_capacity USING (freguesia_join_key)
    WHERE data_ocorrencia IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(litres > 0, 1000 * complaints / litres, NULL) AS complaints_per_1000_litres,
    rank() OVER (
        PARTITION BY month_start
        ORDER BY complaints_per_1000_litres DESC NULLS FIRST, if(litres > 0, 0, complaints) DESC
    )::INTEGER AS rank_no
FROM months SEMI JOIN silver_geography USING (freguesia_norm)
