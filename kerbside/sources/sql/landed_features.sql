-- The features of complete layers, each as a map from lower-cased member name to text.
WITH features AS (
    SELECT layer_url, kind, page_id, feature.key AS position, feature.value AS feature
    FROM last_pages JOIN layer_scan_audit USING (layer_url, kind),
        json_each(doc -> 'features') AS feature
    WHERE outcome = 'complete' AND result_offset BETWEEN 0 AND stop_offset
        AND result_offset % 1000 = 0
),
members AS (
    SELECT layer_url, kind, page_id, position, lower(member.key) AS name,
        arg_max_null(member.value ->> '$', part = 'geometry') AS text
    FROM features, unnest(['attributes', 'geometry']) AS parts (part),
        json_each(feature -> part) AS member
    WHERE member.key IS NOT NULL
    GROUP BY ALL
)
SELECT layer_url, kind, map(list(name ORDER BY name), list(text ORDER BY name)) AS fields
FROM members
GROUP BY layer_url, kind, page_id, position
