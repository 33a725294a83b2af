-- Archive and wire stories as one typed table, every column but the wire ids, which are
-- fixed only as a set (DuckDB dialect).
WITH archive AS (
    SELECT id, title,
           CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%d/%m/%Y') END AS TIMESTAMP) AS date,
           description, country, category, symbol, url, importance, tag, tag_confidence,
           replace(commodity, '-', ' ') AS spaced
    FROM news_archive WHERE date IS NOT NULL AND date <> ''
),
wire AS (
    SELECT CAST(NULL AS BIGINT) AS id, title,
           CAST(CAST(COALESCE(
               CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                    THEN try_strptime(date, '%d/%m/%Y %H:%M:%S') END,
               CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%d/%m/%Y') END
           ) AS DATE) AS TIMESTAMP) AS date,
           description, country, 'Commodity' AS category, CAST(NULL AS VARCHAR) AS symbol, url,
           CAST(CASE WHEN importance >= 0 THEN floor(importance + 0.5) ELSE ceil(importance - 0.5) END AS BIGINT) AS importance,
           tag, confidence AS tag_confidence, replace(id, '-', ' ') AS spaced
    FROM news_tagged
    WHERE title IS NOT NULL AND date IS NOT NULL AND date <> '' AND id NOT IN ('BAID', 'BCTI')
),
stories AS (SELECT * FROM archive UNION ALL SELECT * FROM wire)
SELECT CASE WHEN id IS NULL THEN NULL ELSE id END AS id, title, date, description, country, category, symbol, url,
       importance, tag, tag_confidence,
       CASE lower(spaced)
           WHEN 'lpg' THEN 'LPG' WHEN 'rapeseed oil' THEN 'Rapeseed' WHEN 'brent crude oil' THEN 'Brent'
           WHEN 'cement' THEN 'Cement' WHEN 'steel' THEN 'Steel' WHEN 'iron ore' THEN 'Iron Ore'
           WHEN 'bitumen' THEN 'Bitumen' WHEN 'urea' THEN 'Urea'
           ELSE array_to_string(list_transform(string_split(spaced, ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')
       END AS commodity
FROM stories
