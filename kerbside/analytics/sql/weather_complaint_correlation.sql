WITH pairs AS (
    SELECT today.concelho_norm, today.complaints,
        (today.data_referencia - earlier.data_referencia)::INTEGER AS lag_days,
        unnest(['temp_media', 'precipitacao_total_mm']) AS measure,
        unnest([earlier.temp_media, earlier.precipitacao_total_mm]) AS reading
    FROM municipal_daily_series AS today
    JOIN municipal_daily_series AS earlier USING (concelho_norm)
    WHERE today.data_referencia - earlier.data_referencia BETWEEN 0 AND 3
)
SELECT concelho_norm, measure, lag_days, count(reading) AS pairs,
    CASE WHEN count(reading) >= 3 AND isfinite(corr(complaints, reading))
        THEN corr(complaints, reading)
    END AS correlation
FROM pairs
GROUP BY concelho_norm, measure, lag_days
