WITH factors AS (
    SELECT unnest(['share_children', 'share_elderly', 'share_university', 'litres_per_inhabitant'])
        AS factor
),
pairs AS (
    SELECT factor, x, complaints_per_1000 AS y,
        rank() OVER (PARTITION BY factor ORDER BY x)
            + (count(*) OVER (PARTITION BY factor, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY factor ORDER BY y)
            + (count(*) OVER (PARTITION BY factor, y) - 1) / 2 AS y_rank
    FROM (SELECT * FROM municipal_service_ratios JOIN municipal_demographics ON geocod = codigoine)
    UNPIVOT (x FOR factor IN (share_children, share_elderly, share_university, litres_per_inhabitant))
    WHERE y IS NOT NULL
)
SELECT factor, count(x) AS municipalities,
    CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(x_rank, y_rank) END AS spearman
FROM factors LEFT JOIN pairs USING (factor)
GROUP BY factor
