SELECT request_key AS concelho,
    if(lon IS NULL, NULL, lat) AS latitude, if(lat IS NULL, NULL, lon) AS longitude,
    (lat <> 0 AND lon <> 0) IS TRUE AS usable
FROM (
    SELECT request_key, try_cast(doc ->> '$[0].lat' AS DOUBLE) AS lat,
        try_cast(doc ->> '$[0].lon' AS DOUBLE) AS lon
    FROM last_replies
    WHERE service = 'geocode'
)
