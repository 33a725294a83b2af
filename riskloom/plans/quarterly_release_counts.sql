-- Released record counts per reporter and calendar quarter (DuckDB dialect).
SELECT reportercode,
       TRY_CAST(substr(period, 1, 4) AS BIGINT) AS refyear,
       CAST(CASE WHEN TRY_CAST(substr(period, 5, 2) AS BIGINT) BETWEEN 1 AND 12
                 THEN (TRY_CAST(substr(period, 5, 2) AS BIGINT) - 1) // 3 + 1 END AS BIGINT) AS quarter,
       TRY_CAST(substr(period, 1, 4) AS BIGINT) * 10
         + CASE WHEN TRY_CAST(substr(period, 5, 2) AS BIGINT) BETWEEN 1 AND 12
                THEN (TRY_CAST(substr(period, 5, 2) AS BIGINT) - 1) // 3 + 1 END AS quarter_num,
       SUM(CAST(totalrecords AS DOUBLE)) AS total_records_quarter
FROM trade_availability
GROUP BY 1, 2, 3, 4
