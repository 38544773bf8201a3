SELECT DISTINCT ON (layer_url, kind, result_offset) *, try_cast(body AS JSON) AS doc,
    coalesce(json_array_length(doc, '$.features'), 0) AS features
FROM layer_pages
ORDER BY page_id DESC
