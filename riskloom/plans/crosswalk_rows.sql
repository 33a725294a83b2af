-- The commodity crosswalk unchanged (DuckDB dialect).
SELECT * FROM commodity_crosswalk
