SELECT * EXCLUDE (reply_id, position)
FROM reply_readings
WHERE reply_id IN (SELECT reply_id FROM last_replies)
    AND concelho IN (SELECT concelho FROM ingest_geography)
    AND concelho IN (SELECT concelho FROM geocode_municipalities WHERE usable)
