SELECT *, complaints * (parish_rows - 1) AS overcounted
FROM (
    SELECT freguesia_norm, count(*) AS parish_rows, count(DISTINCT codigoine) AS municipalities,
        (
            SELECT count(*)
            FROM silver_incidents JOIN reporting_days ON data_ocorrencia::DATE = data_referencia
            WHERE freguesia_join_key = freguesia_norm
        ) AS complaints
    FROM silver_geography
    GROUP BY freguesia_norm
)
WHERE freguesia_norm IS NOT NULL AND parish_rows > 1
