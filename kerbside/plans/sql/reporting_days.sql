SELECT DATE '2023-01-01' + day_no::INTEGER AS data_referencia,
    strftime(data_referencia, '%A') AS dia_semana,
    (isodow(data_referencia) >= 6)::INTEGER AS is_fim_de_semana
FROM range(1095) AS days (day_no)
