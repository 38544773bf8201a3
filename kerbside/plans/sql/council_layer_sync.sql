WITH stored AS (
    SELECT cod_sig, arg_max(struct_pack(tprs_desc, fre_ab, top_mod_1, x, y), objectid) AS was
    FROM point_editions
    WHERE cod_sig IS NOT NULL AND edition = (SELECT max(edition) FROM point_editions)
    GROUP BY ALL
),
layer AS (
    SELECT cod_sig, arg_max(struct_pack(tprs_desc, fre_ab, top_mod_1, x, y), objectid) AS becomes
    FROM council_points
    WHERE cod_sig IS NOT NULL
    GROUP BY ALL
)
SELECT cod_sig,
    CASE
        WHEN was IS NULL THEN 'insert'
        WHEN becomes IS NULL THEN 'delete'
        WHEN was IS DISTINCT FROM becomes THEN 'update'
        ELSE 'keep'
    END AS change_kind,
    unnest(coalesce(becomes, was))
FROM stored FULL JOIN layer USING (cod_sig)
