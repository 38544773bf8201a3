WITH uses AS (
    SELECT element ->> 'id' AS id,
        unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_value
    FROM map_elements
)
SELECT tag_key, count(DISTINCT id) AS nodes, count(DISTINCT tag_value) AS distinct_values,
    (
        SELECT tag_value FROM uses AS same
        WHERE same.tag_key = uses.tag_key AND tag_value IS NOT NULL
        GROUP BY tag_value ORDER BY count(DISTINCT id) DESC, tag_value LIMIT 1
    ) AS top_value,
    count(*) OVER (PARTITION BY lower(tag_key)) > 1 AS case_clash
FROM uses
GROUP BY tag_key
