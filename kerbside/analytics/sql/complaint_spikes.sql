SELECT today.freguesia_join_key, today.data_ref, today.total_queixas,
    sum(earlier.total_queixas) / 28 AS baseline, count(*)::INTEGER AS active_days,
    today.total_queixas / baseline AS times_baseline
FROM daily_parish_incidents AS today
JOIN daily_parish_incidents AS earlier
    ON earlier.freguesia_join_key = today.freguesia_join_key
    AND today.data_ref - earlier.data_ref BETWEEN 1 AND 28
WHERE today.total_queixas >= 10
GROUP BY 1, 2, 3
HAVING active_days >= 14 AND 28 * today.total_queixas > 3 * sum(earlier.total_queixas)
