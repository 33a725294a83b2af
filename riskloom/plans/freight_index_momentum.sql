-- Per freight index: mean normalised level in the 7 days before 2025-12-31 and the 7
-- days before that, and their percent change (DuckDB dialect).
WITH levels AS (
    SELECT CASE route WHEN 'dirty' THEN 'baltic_dirty_tanker' ELSE 'baltic_clean_tanker' END AS index_name,
           CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(date, '%d/%m/%Y') END AS DATE) AS d,
           price AS level
    FROM tanker_rates WHERE route IN ('dirty', 'clean') AND price IS NOT NULL
    UNION ALL
    SELECT CASE commodity WHEN 'baltic' THEN 'baltic_dry_index' ELSE 'containerized_freight' END,
           CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(date, '%d/%m/%Y') END AS DATE),
           COALESCE(TRY_CAST(replace(open, ',', '') AS DOUBLE), TRY_CAST(replace(close, ',', '') AS DOUBLE))
    FROM freight_indices
    WHERE commodity IN ('baltic', 'contain')
      AND COALESCE(TRY_CAST(replace(open, ',', '') AS DOUBLE), TRY_CAST(replace(close, ',', '') AS DOUBLE)) IS NOT NULL
),
normed AS (
    SELECT index_name, d,
           (level - min(level) OVER w) / nullif(max(level) OVER w - min(level) OVER w, 0) AS norm
    FROM levels WINDOW w AS (PARTITION BY index_name)
),
momentum AS (
    SELECT index_name,
           avg(norm) FILTER (WHERE d >= DATE '2025-12-24') AS last_7_norm_avg,
           avg(norm) FILTER (WHERE d >= DATE '2025-12-17' AND d < DATE '2025-12-24') AS prior_7_norm_avg
    FROM normed
    WHERE d >= DATE '2025-12-17'
    GROUP BY index_name
)
SELECT index_name, last_7_norm_avg, prior_7_norm_avg,
       (last_7_norm_avg - prior_7_norm_avg) / nullif(prior_7_norm_avg, 0) * 100.0 AS momentum
FROM momentum
