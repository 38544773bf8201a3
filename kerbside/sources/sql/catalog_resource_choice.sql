SELECT DISTINCT ON (request_key) request_key AS dataset, item.key::INTEGER + 1 AS resource_no,
    item.value ->> 'name' AS resource_name, item.value ->> 'format' AS resource_format,
    item.value ->> 'url' AS url
FROM last_replies, json_each(doc -> '$.result.resources') AS item
WHERE service = 'catalog' AND (doc -> 'success') = 'true'
    AND lower(resource_format) IN ('xlsx', 'xls', 'excel', 'csv')
ORDER BY lower(resource_format) = 'csv', resource_no
