SELECT freguesia_join_key, latitude, longitude, count(*) AS complaints
FROM silver_incidents SEMI JOIN located_points ON lat = latitude AND lon = longitude
GROUP BY ALL
