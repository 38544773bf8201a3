WITH cells AS (
    SELECT geocod, ano_referencia, dim_4, dim_5, count(*) FILTER (is_total) AS total_rows,
        sum(valor) FILTER (is_total)::BIGINT AS total_value,
        sum(valor) FILTER (is_total IS NOT TRUE)::BIGINT AS detail_value
    FROM (SELECT *, dim_3 = 'T' OR dim_3_t = 'HM' AS is_total FROM census_cells)
    GROUP BY ALL
)
SELECT geocod, ano_referencia, dim_4, dim_5,
    CASE
        WHEN total_value IS NULL THEN 'no_total'
        WHEN total_rows > 1 THEN 'repeated_total'
        WHEN detail_value IS NULL THEN 'no_details'
        WHEN total_value <> detail_value THEN 'mismatch'
    END AS problem,
    total_rows, total_value, detail_value
FROM cells
WHERE problem IS NOT NULL
