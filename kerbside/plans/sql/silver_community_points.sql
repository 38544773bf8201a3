SELECT osm_id, latitude, longitude, amenity, recycling_type,
    regexp_full_match(glass, 'yes|true|1', 'i') IS TRUE AS recicla_vidro,
    regexp_full_match(paper, 'yes|true|1', 'i') IS TRUE AS recicla_papel,
    regexp_full_match(plastic, 'yes|true|1', 'i') IS TRUE AS recicla_plastico
FROM (
    SELECT *, lat AS latitude, lon AS longitude,
        coalesce(recycling_glass, recycling_glass_bottles) AS glass,
        coalesce(recycling_paper, recycling_cardboard) AS paper,
        coalesce(recycling_plastic, recycling_plastic_bottles, recycling_plastic_packaging) AS plastic
    FROM map_nodes
)
