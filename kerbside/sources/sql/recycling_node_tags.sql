SELECT DISTINCT (element ->> 'id')::BIGINT AS osm_id,
    unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_value
FROM map_elements
WHERE tags['amenity'] = 'recycling'
