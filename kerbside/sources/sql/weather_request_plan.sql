SELECT concelho, latitude, longitude,
    DATE '2023-01-01' AS start_date, DATE '2025-12-15' AS end_date,
    'temperature_2m,relative_humidity_2m,rain,wind_speed_10m' AS hourly,
    concat(
        'https://weather.example/archive?latitude=', latitude, '&longitude=', longitude,
        '&start_date=', start_date, '&end_date=', end_date, '&hourly=', url_encode(hourly),
        '&timezone=Europe%2FLisbon'
    ) AS url
FROM geocode_municipalities
WHERE usable AND concelho IN (SELECT concelho FROM ingest_geography)
