SELECT freguesia_join_key, data_ocorrencia::DATE - back::INTEGER AS window_start,
    window_start + 6 AS window_end,
    count(*) FILTER (is_pragas = 1) AS pest_reports, count(*) AS complaints
FROM silver_incidents, range(7) AS steps (back)
WHERE data_ocorrencia IS NOT NULL AND freguesia_join_key IS NOT NULL
GROUP BY freguesia_join_key, window_start
HAVING pest_reports >= 5 AND 5 * pest_reports >= complaints
