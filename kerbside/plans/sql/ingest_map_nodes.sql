SELECT request_key AS search_area,
    try_cast(if(map_contains(tags, 'osm_id'), tags['osm_id'], element ->> 'id') AS BIGINT) AS osm_id,
    try_cast(if(map_contains(tags, 'lat'), tags['lat'], element ->> 'lat') AS DOUBLE) AS lat,
    try_cast(if(map_contains(tags, 'lon'), tags['lon'], element ->> 'lon') AS DOUBLE) AS lon,
    coalesce(cardinality(tags), 0)::INTEGER AS tag_count,
    tags['amenity'] AS amenity, tags['recycling_type'] AS recycling_type,
    tags['recycling:glass'] AS recycling_glass,
    tags['recycling:glass_bottles'] AS recycling_glass_bottles,
    tags['recycling:paper'] AS recycling_paper,
    tags['recycling:cardboard'] AS recycling_cardboard,
    tags['recycling:plastic'] AS recycling_plastic,
    tags['recycling:plastic_bottles'] AS recycling_plastic_bottles,
    tags['recycling:plastic_packaging'] AS recycling_plastic_packaging
FROM map_elements
