WITH wanted AS (
    SELECT service, request_key, varcd FROM api_replies
    WHERE service IN ('district', 'municipality', 'parishes', 'map', 'catalog')
    UNION
    SELECT 'geocode', concelho, NULL FROM ingest_geography
    UNION
    SELECT 'weather', concelho, NULL FROM weather_request_plan
    UNION
    SELECT 'census', codigoine, unnest(['0011638', '0012582', '0011697']) FROM ingest_geography
    WHERE codigoine IS NOT NULL
)
SELECT wanted.*,
    CASE
        WHEN reply_id IS NULL THEN 'never_tried'
        WHEN status IS NULL THEN 'no_reply'
        WHEN status <> 200 THEN 'http_error'
        WHEN doc IS NULL OR json_type(doc) NOT IN ('OBJECT', 'ARRAY') THEN 'bad_json'
    END AS reason,
    count(reply_id) OVER request AS attempts, status AS last_status
FROM wanted
LEFT JOIN parsed_replies AS reply
    ON (reply.service, reply.request_key, reply.varcd)
    IS NOT DISTINCT FROM (wanted.service, wanted.request_key, wanted.varcd)
WINDOW request AS (PARTITION BY wanted.service, wanted.request_key, wanted.varcd)
QUALIFY reason IS NOT NULL AND reply_id IS NOT DISTINCT FROM max(reply_id) OVER request
