WITH fates AS (
    SELECT loaded_on, copies,
        CASE
            WHEN tipo IS NULL THEN 'no_type'
            WHEN filed_at IS NULL THEN 'bad_date'
            WHEN filed_at::DATE NOT BETWEEN '2023-01-01' AND '2025-12-30' THEN 'outside_calendar'
            WHEN freguesia IS NULL THEN 'no_parish'
            WHEN copies IS NULL THEN 'unmatched_parish'
            ELSE 'counted'
        END AS fate
    FROM dated_incidents
    LEFT JOIN (SELECT freguesia_norm, count(*) AS copies FROM silver_geography GROUP BY ALL)
        ON freguesia_norm = lower(strip_accents(trim(freguesia)))
)
SELECT date_trunc('month', loaded_on)::DATE AS load_month, fate, count(*) AS row_count,
    sum(if(fate = 'counted', copies, 0))::BIGINT AS fact_complaints
FROM fates
GROUP BY ALL
