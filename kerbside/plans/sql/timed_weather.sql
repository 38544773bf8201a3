-- Landed readings with the time that their text spells, or null, and their municipality key.
SELECT *,
    lower(strip_accents(trim(concelho))) AS concelho_norm,
    CASE
        WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){1,2})?')
            AND datetime NOT LIKE '0000%' THEN try_cast(datetime AS TIMESTAMP)
        WHEN regexp_full_match(datetime, '\d\d-\d\d-\d{4}')
            AND datetime NOT LIKE '%0000' THEN try_strptime(datetime, '%d-%m-%Y')
    END AS read_at
FROM weather_hours
