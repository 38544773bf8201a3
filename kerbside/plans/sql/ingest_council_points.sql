SELECT layer_url, fields['objectid']::BIGINT AS objectid, fields['cod_sig'] AS cod_sig,
    fields['idtipo']::BIGINT AS idtipo, fields['tprs_desc'] AS tprs_desc,
    fields['fre_ab'] AS fre_ab, fields['top_mod_1'] AS top_mod_1,
    fields['prsl_local'] AS prsl_local, fields['se_anno_cad_data'] AS se_anno_cad_data,
    fields['tprs_ab'] AS tprs_ab, fields['globalid'] AS globalid,
    fields['x']::DOUBLE AS x, fields['y']::DOUBLE AS y
FROM landed_features
WHERE kind = 'points'
