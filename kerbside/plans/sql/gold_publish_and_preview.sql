SELECT row_number() OVER (ORDER BY data_referencia DESC, freguesia, concelho)::INTEGER AS row_no,
    data_referencia, freguesia, num_ecopontos, total_queixas_diarias
FROM gold_daily_analysis
WHERE total_queixas_diarias > 0
QUALIFY row_no <= 5
