-- Landed complaints with the time that their text spells, or null.
SELECT *,
    CASE
        WHEN regexp_full_match(dt_registo, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){1,2})?')
            AND dt_registo NOT LIKE '0000%' THEN try_cast(dt_registo AS TIMESTAMP)
        WHEN regexp_full_match(dt_registo, '\d\d-\d\d-\d{4}')
            AND dt_registo NOT LIKE '%0000' THEN try_strptime(dt_registo, '%d-%m-%Y')
    END AS filed_at
FROM incidents
