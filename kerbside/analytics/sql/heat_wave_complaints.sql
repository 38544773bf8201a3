WITH days AS (
    SELECT *, temp_max >= 32 AS hot,
        data_referencia
            - row_number() OVER (PARTITION BY concelho_norm, hot ORDER BY data_referencia)::INTEGER
            AS island
    FROM municipal_daily_series
    WHERE temp_max IS NOT NULL
),
marked AS (
    SELECT *, hot AND count(*) OVER (PARTITION BY concelho_norm, hot, island) >= 3 AS in_wave
    FROM days
),
usual AS (
    SELECT concelho_norm, avg(complaints) FILTER (NOT in_wave) AS usual_per_day
    FROM marked
    GROUP BY ALL
)
SELECT concelho_norm, min(data_referencia) AS first_day, count(*)::INTEGER AS wave_days,
    max(temp_max) AS peak_temp, sum(complaints)::BIGINT AS complaints,
    sum(pest_complaints)::BIGINT AS pest_complaints, usual_per_day,
    avg(marked.complaints) / nullif(usual_per_day, 0) AS lift
FROM marked JOIN usual USING (concelho_norm)
WHERE in_wave
GROUP BY concelho_norm, island, usual_per_day
