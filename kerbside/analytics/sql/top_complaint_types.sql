SELECT freguesia_join_key,
    row_number() OVER (PARTITION BY freguesia_join_key ORDER BY count(*) DESC, tipo)::INTEGER
        AS rank_no,
    tipo, count(*) AS complaints,
    count(*) / sum(count(*)) OVER (PARTITION BY freguesia_join_key) AS share
FROM silver_incidents
WHERE freguesia IS NOT NULL
GROUP BY freguesia_join_key, tipo
QUALIFY rank_no <= 5
