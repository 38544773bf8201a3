WITH replies AS (
    SELECT DISTINCT ON (request_key, varcd) varcd, request_key, doc, doc -> '$[0].Dados' AS data
    FROM parsed_replies
    WHERE service = 'census' AND varcd IN ('0011638', '0012582', '0011697')
        AND request_key IN (SELECT codigoine FROM ingest_geography)
    ORDER BY reply_id DESC
),
years AS (
    SELECT varcd, request_key, year, data -> ('$."' || year || '"') AS cells
    FROM replies, unnest(json_keys(data)) AS keys (year)
    UNION ALL
    SELECT varcd, request_key, NULL, if(json_exists(doc, '$[0].Dados'), data, doc) FROM replies
)
SELECT varcd, request_key AS codigoine, cell ->> 'geocod' AS geocod, cell ->> 'geodsg' AS geodsg,
    cell ->> 'dim_3' AS dim_3, cell ->> 'dim_3_t' AS dim_3_t,
    cell ->> 'dim_4' AS dim_4, cell ->> 'dim_4_t' AS dim_4_t,
    cell ->> 'dim_5' AS dim_5, cell ->> 'dim_5_t' AS dim_5_t,
    try_cast(regexp_extract(cell ->> 'valor', '^(-?\d+)(\.0*)?$', 1) AS BIGINT) AS valor,
    year AS ano_referencia
FROM years, unnest(json_extract(cells, '$[*]')) AS items (cell)
