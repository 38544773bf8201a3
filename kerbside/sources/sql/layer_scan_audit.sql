WITH steps AS (
    SELECT layer_url, kind, unnest(generate_series(0, count(*) * 1000, 1000)) AS result_offset
    FROM layer_pages
    GROUP BY layer_url, kind
),
stops AS (
    SELECT DISTINCT ON (layer_url, kind) layer_url, kind,
        CASE
            WHEN page_id IS NULL THEN 'missing_page'
            WHEN status IS DISTINCT FROM 200 THEN 'request_failed'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_exists(doc, 'error') THEN 'error_body'
            WHEN features < 1000 THEN 'complete'
        END AS outcome,
        result_offset AS stop_offset
    FROM steps LEFT JOIN last_pages USING (layer_url, kind, result_offset)
    WHERE outcome IS NOT NULL
    ORDER BY result_offset
)
SELECT stops.*,
    coalesce(sum(features) FILTER (
        outcome = 'complete' AND result_offset BETWEEN 0 AND stop_offset AND result_offset % 1000 = 0
    ), 0)::BIGINT AS features_landed,
    count(*) FILTER (result_offset > stop_offset) AS pages_ignored
FROM stops JOIN last_pages USING (layer_url, kind)
GROUP BY ALL
