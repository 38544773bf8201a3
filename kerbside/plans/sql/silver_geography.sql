SELECT codigoine, distrito, concelho, freguesia,
    lower(strip_accents(trim(freguesia))) AS freguesia_norm,
    try_cast(residents AS INTEGER) AS populacao_residente_distrito
FROM parishes
JOIN (
    SELECT geocod, sum(valor) AS residents
    FROM census_cells
    WHERE (dim_3 = 'T' OR dim_3_t = 'HM') AND dim_4 = 'T' AND dim_5 = 'T'
    GROUP BY ALL
) ON geocod = codigoine
