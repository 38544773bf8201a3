WITH versions AS (
    SELECT *, atan(sinh(y / 6378137)) AS north, x / 6378137 AS east
    FROM council_point_history
    WHERE x <> 0 AND y <> 0 AND abs(east) <= pi()
)
SELECT later.cod_sig, later.valid_from AS moved_by,
    earlier.top_mod_1 AS from_street, later.top_mod_1 AS to_street,
    2 * 6371000 * asin(sqrt(
        sin((later.north - earlier.north) / 2) ** 2
        + cos(later.north) * cos(earlier.north) * sin((later.east - earlier.east) / 2) ** 2
    )) AS distance_m
FROM versions AS later
ASOF JOIN versions AS earlier
    ON later.cod_sig = earlier.cod_sig AND later.version_no > earlier.version_no
WHERE (later.x, later.y) <> (earlier.x, earlier.y)
