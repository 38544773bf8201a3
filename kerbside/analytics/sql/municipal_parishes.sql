SELECT DISTINCT lower(strip_accents(trim(concelho))) AS concelho_norm,
    freguesia_norm AS freguesia_join_key
FROM silver_geography
WHERE concelho IS NOT NULL
