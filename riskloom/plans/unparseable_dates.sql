-- Raw date values that would make a strictly parsing job fail (DuckDB dialect).
WITH day_texts AS (
    SELECT 'price_history' AS table_name, 'date' AS column_name, date AS raw_value FROM price_history
    UNION ALL SELECT 'news_archive', 'date', date FROM news_archive
    UNION ALL SELECT 'mining_news', 'pub_date', pub_date FROM mining_news
    UNION ALL SELECT 'freight_indices', 'date', date FROM freight_indices
    UNION ALL SELECT 'tanker_rates', 'date', date FROM tanker_rates
),
bad AS (
    SELECT table_name, column_name, raw_value FROM day_texts
    WHERE raw_value IS NOT NULL
      AND NOT (regexp_full_match(raw_value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
               AND try_strptime(raw_value, '%d/%m/%Y') IS NOT NULL)
    UNION ALL
    SELECT 'trade_availability', 'period', period FROM trade_availability
    WHERE period IS NOT NULL
      AND NOT (regexp_full_match(period, '[0-9]{6}') AND try_strptime(period, '%Y%m') IS NOT NULL)
)
SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM bad
GROUP BY 1, 2, 3
