WITH opened AS (
    SELECT *,
        doc -> CASE service
            WHEN 'district' THEN '$.municipios'
            WHEN 'map' THEN '$.elements'
            WHEN 'weather' THEN '$.hourly'
            WHEN 'catalog' THEN '$.result.resources'
            ELSE '$'
        END AS content,
        try_cast(doc ->> '$[0].lat' AS DOUBLE) <> 0
            AND try_cast(doc ->> '$[0].lon' AS DOUBLE) <> 0 AS located
    FROM parsed_replies
)
SELECT reply_id, service, request_key,
    CASE
        WHEN status IS NULL THEN 'no_reply'
        WHEN status <> 200 THEN 'http_error'
        WHEN doc IS NULL OR json_type(doc) NOT IN ('OBJECT', 'ARRAY') THEN 'bad_json'
        WHEN json_exists(doc, 'error') THEN 'unsuccessful'
        WHEN service = 'catalog' AND (doc -> 'success') IS DISTINCT FROM 'true' THEN 'unsuccessful'
        WHEN coalesce(json_array_length(content) + len(json_keys(content)), 0) = 0 THEN 'empty'
        WHEN service = 'geocode' AND located IS NOT TRUE THEN 'bad_coordinates'
        WHEN service = 'weather' AND reply_id NOT IN (SELECT reply_id FROM even_series)
            THEN 'bad_series'
        ELSE 'ok'
    END AS verdict
FROM opened
