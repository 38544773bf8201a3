WITH records AS (
    SELECT 'parishes' AS table_name, to_json(t) AS record FROM parishes AS t
    UNION ALL SELECT 'census_cells', to_json(t) FROM census_cells AS t
    UNION ALL SELECT 'incidents', to_json(t) FROM incidents AS t
    UNION ALL SELECT 'council_points', to_json(t) FROM council_points AS t
    UNION ALL SELECT 'route_containers', to_json(t) FROM route_containers AS t
    UNION ALL SELECT 'weather_hours', to_json(t) FROM weather_hours AS t
    UNION ALL SELECT 'map_nodes', to_json(t) FROM map_nodes AS t
),
cells AS (
    SELECT table_name, unnest(json_keys(record)) AS column_name, unnest(record -> '$.*') AS cell
    FROM records
)
SELECT table_name, column_name, count(*) AS row_count,
    count(*) - count(cell ->> '$') AS null_count,
    count(DISTINCT if(cell = '-0.0', '0.0', cell ->> '$')) AS distinct_count,
    max(length(cell ->> '$'))
        FILTER (json_type(cell) = 'VARCHAR' AND column_name <> 'loaded_on')::INTEGER AS max_length
FROM cells
GROUP BY ALL
