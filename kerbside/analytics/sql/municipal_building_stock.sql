WITH latest AS (
    SELECT DISTINCT * FROM ingest_census
    QUALIFY ano_referencia IS NOT DISTINCT FROM max(ano_referencia) OVER (PARTITION BY codigoine, varcd)
), people AS (
    SELECT codigoine, sum(valor)::BIGINT AS residents FROM latest
    WHERE varcd = '0011638' AND (dim_3 = 'T' OR dim_3_t = 'HM') AND dim_4 = 'T' GROUP BY ALL
), classes AS (
    SELECT codigoine, dim_3 AS height_class, ano_referencia, sum(valor)::BIGINT AS buildings FROM latest
    WHERE varcd = '0012582' AND dim_3 IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT codigoine, buildings AS total FROM classes WHERE height_class = 'T' AND buildings > 0
)
SELECT classes.*, buildings / total AS share, residents, residents / total AS residents_per_building
FROM classes LEFT JOIN totals USING (codigoine) LEFT JOIN people USING (codigoine)
