-- Price rows whose date fits neither d/M/yyyy nor yyyy-M-d (DuckDB dialect).
SELECT * FROM price_history
WHERE COALESCE(
    CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%d/%m/%Y') END,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(date, '%Y-%m-%d') END
) IS NULL
