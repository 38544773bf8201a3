WITH listed AS (
    SELECT request_key AS district,
        CASE json_type(item) WHEN 'OBJECT' THEN item ->> 'nome' ELSE item ->> '$' END AS name,
        item ->> if(json_exists(item, 'codigoine'), 'codigoine', 'ine') AS code
    FROM last_replies, unnest(json_extract(doc, '$.municipios[*]')) AS items (item)
    WHERE service = 'district'
),
named AS (
    SELECT district, name,
        CASE
            WHEN code <> '' THEN code
            WHEN detail.status <> 200 THEN NULL
            WHEN json_exists(detail.doc, 'codigoine') THEN detail.doc ->> 'codigoine'
            WHEN json_exists(detail.doc, 'ine') THEN detail.doc ->> 'ine'
            ELSE 'N/A'
        END AS codigoine,
        CASE
            WHEN json_type(reply.doc) = 'ARRAY' THEN reply.doc ->> '$[*]'
            WHEN json_exists(reply.doc, 'freguesias') THEN reply.doc ->> '$.freguesias[*]'
            ELSE reply.doc ->> '$.results[*]'
        END AS names
    FROM listed
    JOIN last_replies AS reply ON reply.service = 'parishes' AND reply.request_key = name
    LEFT JOIN last_replies AS detail ON detail.service = 'municipality' AND detail.request_key = name
    WHERE name <> '' AND (reply.status <> 200 OR reply.doc IS NOT NULL)
)
-- DuckDB maps case letter by letter, so the letter that becomes two is spelled out first.
SELECT codigoine, upper(replace(district, 'ß', 'ss')) AS distrito,
    upper(replace(name, 'ß', 'ss')) AS concelho,
    unnest(if(len(names) > 0, names, ['N/A'])) AS freguesia
FROM named
