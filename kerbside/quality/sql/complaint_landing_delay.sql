SELECT date_trunc('month', filed_at)::DATE AS month_start, count(*) AS complaints,
    count(*) FILTER (delay <= 1) / complaints AS within_1,
    count(*) FILTER (delay <= 7) / complaints AS within_7,
    count(*) FILTER (delay <= 30) / complaints AS within_30,
    max(delay)::INTEGER AS longest_delay_days
FROM (SELECT *, loaded_on - filed_at::DATE AS delay FROM dated_incidents)
WHERE tipo IS NOT NULL AND filed_at IS NOT NULL
GROUP BY month_start
