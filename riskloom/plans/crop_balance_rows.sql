-- The crop balance feed unchanged (DuckDB dialect).
SELECT * FROM crop_balances
