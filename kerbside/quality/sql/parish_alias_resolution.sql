WITH names AS (
    SELECT name_key, listed, regexp_replace(name_key, '[^a-z]', '', 'g') AS letters,
        sum(row_count)::BIGINT AS row_count
    FROM sql_parish_spellings
    WHERE source_table <> 'route_containers'
    GROUP BY ALL
)
SELECT short.name_key AS alias_key, short.row_count, count(official.name_key) AS candidates,
    first(official.name_key ORDER BY length(official.letters), official.name_key) AS official_key
FROM names AS short
LEFT JOIN names AS official
    ON official.listed AND length(short.letters) >= 5
    AND left(official.letters, 1) = left(short.letters, 1)
    AND right(official.letters, 5) = right(short.letters, 5)
    AND regexp_matches(official.letters, array_to_string(string_split(short.letters, ''), '.*'))
WHERE NOT short.listed
GROUP BY ALL
