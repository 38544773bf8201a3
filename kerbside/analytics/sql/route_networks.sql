WITH RECURSIVE visits AS (
    SELECT DISTINCT circuito_codigo AS route, cod_sig FROM route_containers WHERE route IS NOT NULL
),
links AS (
    SELECT DISTINCT one.route, other.route AS neighbour
    FROM visits AS one JOIN visits AS other USING (cod_sig)
),
reached AS (
    SELECT route AS start, route FROM visits
    UNION
    SELECT start, neighbour FROM reached JOIN links USING (route)
),
members AS (SELECT route, min(start) AS network_id FROM reached GROUP BY ALL)
SELECT route AS id_circuito, networks.*
FROM members
JOIN (
    SELECT network_id, count(DISTINCT route) AS network_routes,
        count(DISTINCT cod_sig) AS network_stops
    FROM members JOIN visits USING (route)
    GROUP BY ALL
) AS networks USING (network_id)
