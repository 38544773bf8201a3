WITH RECURSIVE places AS (
    SELECT [latitude, longitude] AS place, sum(complaints)::BIGINT AS complaints
    FROM complaint_locations
    GROUP BY ALL
),
pairs AS (
    SELECT [latitude, longitude] AS place, places.place AS other, complaints AS weight, distance_m
    FROM nearby_points JOIN places ON places.place = [lat, lon]
    WHERE origin = 'block' AND distance_m <= 250
),
density AS (
    SELECT place, complaints, sum(weight)::BIGINT AS complaints_nearby
    FROM places JOIN pairs USING (place)
    GROUP BY ALL
),
cores AS (SELECT place AS core FROM density WHERE complaints_nearby >= 300),
links AS (SELECT place, core, distance_m FROM pairs JOIN cores ON core = other),
names (core, hotspot) USING KEY (core) AS (
    SELECT core, core FROM cores
    UNION ALL
    SELECT links.core, min(names.hotspot)
    FROM names JOIN links ON links.place = names.core
    JOIN recurring.names AS known ON known.core = links.core AND names.hotspot < known.hotspot
    GROUP BY links.core
)
SELECT DISTINCT ON (place) place[1] AS latitude, place[2] AS longitude,
    complaints, complaints_nearby,
    CASE WHEN complaints_nearby >= 300 THEN 'core' WHEN core IS NULL THEN 'outside' ELSE 'border' END
        AS role,
    hotspot[1] AS hotspot_latitude, hotspot[2] AS hotspot_longitude
FROM density LEFT JOIN links USING (place) LEFT JOIN names USING (core)
ORDER BY distance_m, core
