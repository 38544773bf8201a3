WITH words AS (
    SELECT unnest(['2ª', '3ª', '4ª', '5ª', '6ª', 'sabado', 'domingo']) AS word,
        unnest(range(1, 8))::INTEGER AS weekday_no
),
phrases AS (
    SELECT word AS phrase, weekday_no FROM words
    UNION ALL
    SELECT 'todos os dias', weekday_no FROM words
    UNION ALL
    SELECT since.word || '\pZ*(feira)?\pZ*a\pZ*' || until.word, day.weekday_no
    FROM words AS since, words AS until, words AS day
    WHERE (day.weekday_no - since.weekday_no + 7) % 7 <= (until.weekday_no - since.weekday_no + 7) % 7
),
rules AS (
    SELECT DISTINCT circuito_regra, weekday_no
    FROM (SELECT DISTINCT circuito_regra FROM route_containers)
    JOIN phrases ON regexp_matches(lower(strip_accents(circuito_regra)), phrase)
)
SELECT objectid, weekday_no, circuito_codigo AS id_circuito,
    CASE WHEN regexp_full_match(circuito_hora_inicio, '([01]?\d|2[0-3]):[0-5]\d')
        THEN (epoch(try_cast(circuito_hora_inicio AS TIME)) / 60)::INTEGER
    END AS start_minute
FROM route_containers JOIN rules USING (circuito_regra)
