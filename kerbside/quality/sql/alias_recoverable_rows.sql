SELECT official_key, source_table, count(*) AS aliases,
    sum(lost.row_count)::BIGINT AS recoverable_rows
FROM unmatched_parish_names AS lost
JOIN parish_alias_resolution ON alias_key = name_key AND candidates = 1
GROUP BY ALL
