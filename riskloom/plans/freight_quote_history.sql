-- Tanker assessments and freight quotes as one typed daily table (DuckDB dialect).
SELECT CASE route WHEN 'dirty' THEN 'BAID' ELSE 'BCTI' END AS symbol,
       strptime(date, '%d/%m/%Y') AS date,
       CAST(NULL AS DOUBLE) AS open, price AS high, price AS low, price AS close,
       CASE route WHEN 'dirty' THEN 'Baltic Dirty Tanker' ELSE 'Baltic Clean Tanker' END AS commodity
FROM tanker_rates WHERE route IN ('dirty', 'clean')
UNION ALL
SELECT symbol, strptime(date, '%d/%m/%Y'),
       TRY_CAST(replace(open, ',', '') AS DOUBLE), TRY_CAST(replace(high, ',', '') AS DOUBLE),
       TRY_CAST(replace(low, ',', '') AS DOUBLE), TRY_CAST(replace(close, ',', '') AS DOUBLE), commodity
FROM freight_indices
