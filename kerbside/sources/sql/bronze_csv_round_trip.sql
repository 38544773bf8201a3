SELECT objectid, nullif(cod_sig, '') AS cod_sig, idtipo,
    nullif(COLUMNS('^(tprs_desc|fre_ab|top_mod_1|prsl_local|se_anno_cad_data|tprs_ab|globalid)$'), '')
        AS '\1',
    x, y
FROM council_points
