SELECT source_table, name_key,
    CASE
        WHEN name_key IS NULL THEN 'no_name'
        WHEN name_key IN (SELECT lower(strip_accents(trim(freguesia))) FROM parishes)
            THEN 'no_population'
        ELSE 'unknown_name'
    END AS reason,
    count(*) AS row_count
FROM (
    SELECT 'incidents' AS source_table, freguesia_join_key AS name_key FROM silver_incidents
    UNION ALL SELECT 'council_points', lower(strip_accents(trim(fre_ab))) FROM council_points
)
ANTI JOIN silver_geography ON name_key = freguesia_norm
GROUP BY source_table, name_key
