SELECT lower(strip_accents(trim(ponto_recolha_freguesia))) AS freguesia_join_key, contentor_residuo,
    coalesce(sum(contentor_total_litros), 0) AS installed_litres,
    coalesce(sum(contentor_total_litros * days), 0) AS weekly_litres,
    count(*) FILTER (days IS NULL) AS unscheduled_rows
FROM route_containers
LEFT JOIN (SELECT objectid, count(*) AS days FROM route_weekday_schedule GROUP BY ALL)
    USING (objectid)
GROUP BY ALL
