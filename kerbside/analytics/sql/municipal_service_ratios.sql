WITH members AS (
    SELECT DISTINCT codigoine AS code, freguesia_norm AS freguesia_join_key FROM silver_geography
),
supply AS (SELECT * FROM members JOIN silver_council_points USING (freguesia_join_key)),
demand AS (SELECT * FROM members JOIN silver_incidents USING (freguesia_join_key))
SELECT *,
    if(points > 0, population / points, NULL) AS inhabitants_per_point,
    if(population > 0, litres / population, NULL) AS litres_per_inhabitant,
    if(population > 0, 1000 * complaints / population, NULL) AS complaints_per_1000
FROM (
    SELECT DISTINCT codigoine, populacao_residente_distrito AS population,
        (SELECT count(DISTINCT id_cml) FROM supply WHERE code = codigoine) AS points,
        (SELECT ifnull(sum(capacidade_litros), 0) FROM supply WHERE code = codigoine)::BIGINT
            AS litres,
        (SELECT count(*) FROM demand WHERE code = codigoine) AS complaints
    FROM silver_geography
)
