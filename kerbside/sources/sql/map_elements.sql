SELECT request_key, element, (element -> 'tags')::MAP(VARCHAR, VARCHAR) AS tags
FROM last_replies, unnest(json_extract(doc, '$.elements[*]')) AS elements (element)
WHERE service = 'map'
