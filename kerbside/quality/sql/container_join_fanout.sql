SELECT lower(strip_accents(trim(fre_ab))) AS freguesia_join_key, count(*) AS points,
    count(*) FILTER (matches = 0) AS points_without_containers,
    sum(greatest(matches, 1))::BIGINT AS joined_rows, max(matches) AS most_containers
FROM (
    SELECT fre_ab, (SELECT count(*) FROM route_containers WHERE cod_sig = point.cod_sig) AS matches
    FROM council_points AS point
)
GROUP BY ALL
