WITH editions AS (
    SELECT edition, row_number() OVER (ORDER BY edition) AS edition_no
    FROM (SELECT DISTINCT edition FROM point_editions)
),
listings AS (
    SELECT DISTINCT ON (edition, cod_sig) *
    FROM point_editions JOIN editions USING (edition)
    WHERE cod_sig IS NOT NULL
    ORDER BY objectid DESC
),
versions AS (
    SELECT cod_sig, tprs_desc, fre_ab, top_mod_1, x, y, island,
        min(edition) AS valid_from, max(edition_no) AS last_no
    FROM (
        SELECT *, edition_no - row_number() OVER (
            PARTITION BY cod_sig, tprs_desc, fre_ab, top_mod_1, x, y ORDER BY edition
        ) AS island
        FROM listings
    )
    GROUP BY ALL
)
SELECT cod_sig, row_number() OVER (PARTITION BY cod_sig ORDER BY valid_from)::INTEGER AS version_no,
    valid_from, edition AS valid_to, tprs_desc, fre_ab, top_mod_1, x, y
FROM versions
LEFT JOIN editions ON edition_no = last_no + 1
