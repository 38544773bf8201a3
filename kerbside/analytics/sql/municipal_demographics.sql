WITH cells AS (
    SELECT DISTINCT *, if(dim_3 = 'T' OR dim_3_t = 'HM', valor, NULL) AS people
    FROM census_cells
    WHERE geocod IS NOT NULL
    QUALIFY ano_referencia IS NOT DISTINCT FROM max(ano_referencia) OVER (PARTITION BY geocod)
)
SELECT geocod, ano_referencia, sum(people) FILTER (dim_4 = 'T' AND dim_5 = 'T')::BIGINT AS residents,
    sum(people) FILTER (dim_4 = '1' AND dim_5 = 'T') / if(residents > 0, residents, NULL)
        AS share_children,
    sum(people) FILTER (dim_4 = '5' AND dim_5 = 'T') / if(residents > 0, residents, NULL)
        AS share_elderly,
    sum(people) FILTER (dim_4 = 'T' AND dim_5 = '4') / if(residents > 0, residents, NULL)
        AS share_university
FROM cells
GROUP BY geocod, ano_referencia
