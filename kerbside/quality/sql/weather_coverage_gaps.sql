WITH expected AS (
    SELECT concelho_norm,
        unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 HOUR)) AS read_at
    FROM (SELECT DISTINCT lower(strip_accents(trim(concelho))) AS concelho_norm FROM parishes)
    WHERE concelho_norm IS NOT NULL
),
missing AS (
    SELECT *,
        read_at - to_hours(row_number() OVER (PARTITION BY concelho_norm ORDER BY read_at)) AS island
    FROM expected
    ANTI JOIN (SELECT * FROM timed_weather WHERE temperatura_c IS NOT NULL)
        USING (concelho_norm, read_at)
)
SELECT concelho_norm, min(read_at) AS gap_start, max(read_at) AS gap_end, count(*) AS missing_hours
FROM missing
GROUP BY concelho_norm, island
