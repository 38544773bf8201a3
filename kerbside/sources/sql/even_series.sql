-- The weather replies whose five arrays are all there and equally long.
SELECT reply_id, request_key,
    try_cast(doc -> '$.hourly.time' AS VARCHAR[]) AS times,
    try_cast(doc -> '$.hourly.temperature_2m' AS DOUBLE[]) AS temperatures,
    try_cast(doc -> '$.hourly.rain' AS DOUBLE[]) AS rains,
    try_cast(doc -> '$.hourly.wind_speed_10m' AS DOUBLE[]) AS winds,
    try_cast(doc -> '$.hourly.relative_humidity_2m' AS BIGINT[]) AS humidities
FROM parsed_replies
WHERE service = 'weather' AND len(times) = len(temperatures) AND len(times) = len(rains)
    AND len(times) = len(winds) AND len(times) = len(humidities)
