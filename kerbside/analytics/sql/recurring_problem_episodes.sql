WITH days AS (
    SELECT subseccao, tipo, filed_at::DATE AS day, count(*) AS filed
    FROM dated_incidents
    WHERE subseccao IS NOT NULL AND tipo IS NOT NULL AND filed_at IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT * FROM days
    ANTI JOIN days AS earlier
        ON (earlier.subseccao, earlier.tipo) = (days.subseccao, days.tipo)
        AND days.day - earlier.day BETWEEN 1 AND 3
)
SELECT subseccao, tipo, starts.day AS first_day, max(days.day) AS last_day,
    count(*)::INTEGER AS active_days, sum(days.filed)::BIGINT AS complaints
FROM days ASOF JOIN starts USING (subseccao, tipo, day)
GROUP BY ALL
HAVING active_days >= 3
