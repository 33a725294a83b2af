-- Bad-news pressure and status per commodity from the archive and the news wire at
-- 2025-12-31, full-joined to the commodity crosswalk (DuckDB dialect; roundings act on the shortest decimal form, half up).
WITH named AS (
    SELECT CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(date, '%d/%m/%Y') END AS DATE) AS d,
           replace(commodity, '-', ' ') AS spaced, tag
    FROM news_archive
    UNION ALL
    SELECT CAST(COALESCE(
               CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                    THEN try_strptime(date, '%d/%m/%Y %H:%M:%S') END,
               CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN try_strptime(date, '%d/%m/%Y') END) AS DATE),
           replace(id, '-', ' '), tag
    FROM news_tagged
    WHERE title IS NOT NULL AND id NOT IN ('BAID', 'BCTI')
),
stories AS (
    SELECT d,
           CASE lower(spaced)
               WHEN 'lpg' THEN 'LPG' WHEN 'rapeseed oil' THEN 'Rapeseed' WHEN 'brent crude oil' THEN 'Brent'
               WHEN 'cement' THEN 'Cement' WHEN 'steel' THEN 'Steel' WHEN 'iron ore' THEN 'Iron Ore'
               WHEN 'bitumen' THEN 'Bitumen' WHEN 'urea' THEN 'Urea'
               ELSE array_to_string(list_transform(string_split(spaced, ' '),
                                                   lambda w: upper(w[1:1]) || lower(w[2:])), ' ')
           END AS commodity,
           CASE WHEN tag = 'NEUTRAL' THEN 0 ELSE 1 END AS is_bad
    FROM named
),
counts AS (
    SELECT commodity,
           count(*) FILTER (WHERE d >= DATE '2025-12-01') AS n,
           coalesce(sum(is_bad) FILTER (WHERE d >= DATE '2025-12-01'), 0) AS bad,
           count(*) FILTER (WHERE d >= DATE '2025-11-01' AND d < DATE '2025-12-01') AS pn,
           coalesce(sum(is_bad) FILTER (WHERE d >= DATE '2025-11-01' AND d < DATE '2025-12-01'), 0) AS pbad
    FROM stories
    WHERE d >= DATE '2025-11-01'
    GROUP BY commodity
),
parts AS (
    SELECT *, max(n) OVER () AS mx,
           coalesce(CAST(bad AS DOUBLE) / nullif(n, 0) * 100.0, 0.0) AS b,
           coalesce(CAST(pbad AS DOUBLE) / nullif(pn, 0) * 100.0, 0.0) AS p
    FROM counts
),
scored AS (
    SELECT *,
           CASE WHEN p = 0 THEN CASE WHEN b > 0 THEN 100.0 ELSE 0.0 END ELSE (b - p) / p * 100.0 END AS c,
           0.1 + 0.9 * ln(n + 1) / nullif(ln(mx + 1), 0) AS f,
           CASE WHEN mx - 3 IN (0, 1) THEN NULL
                ELSE CAST(trunc(CAST(n - 3 AS DOUBLE) / (mx - 3)) AS BIGINT) END AS q
    FROM parts
),
final AS (
    SELECT commodity,
           n AS last_30_days_total, CAST(bad AS BIGINT) AS last_30_days_bad_news, CAST(round(CAST(CAST(b AS VARCHAR) AS DECIMAL(38, 24)), 1) AS DOUBLE) AS last_30_days_bad_percent,
           pn AS prior_30_days_total, CAST(pbad AS BIGINT) AS prior_30_days_bad_news, CAST(round(CAST(CAST(p AS VARCHAR) AS DECIMAL(38, 24)), 1) AS DOUBLE) AS prior_30_days_bad_percent,
           CAST(round(CAST(CAST(c AS VARCHAR) AS DECIMAL(38, 24)), 1) AS DOUBLE) AS bad_news_percent_change,
           CAST(round(CAST(CAST(f AS VARCHAR) AS DECIMAL(38, 24)), 2) AS DOUBLE) AS news_frequency_factor,
           CAST(round(CAST(CAST((b * 0.6 + greatest(c, 0.0) * 0.2 + 100.0 * f * 0.2)
                 * CASE WHEN n = 1 THEN 0.3 WHEN n = 2 THEN 0.5
                        WHEN q < 0 THEN NULL ELSE 0.6 + 0.4 * sqrt(q) END AS VARCHAR) AS DECIMAL(38, 24)), 1) AS DOUBLE) AS score
    FROM scored
),
with_status AS (
    SELECT *,
           CASE WHEN score > 80 THEN 'Red Node' WHEN score >= 60 THEN 'Red' WHEN score >= 30 THEN 'Yellow'
                ELSE 'Green' END AS status_color
    FROM final
)
SELECT f.*,
       x.sub_commodity, x.mapped_commodity_name, x.comtrade_hs_names, x.comtrade_hs_codes, x.te_news_commodity
FROM with_status f
FULL OUTER JOIN commodity_crosswalk x ON f.commodity = x.te_news_commodity
