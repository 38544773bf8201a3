SELECT * FROM daily_parish_incidents WHERE data_ref IS NOT NULL AND freguesia_join_key IS NOT NULL
