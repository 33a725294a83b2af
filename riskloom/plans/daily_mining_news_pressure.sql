-- Daily history of the mining news pressure score for every day of 2025
-- (DuckDB dialect; roundings act on the shortest decimal form, half up; a calendar joined to the stories, day by day).
WITH stories AS (
    SELECT CAST(CASE WHEN regexp_full_match(pub_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(pub_date, '%d/%m/%Y') END AS DATE) AS d,
           array_to_string(list_transform(string_split(replace(commodity, '-', ' '), ' '),
                                          lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS commodity,
           CASE WHEN tag = 'NEUTRAL' THEN 0 ELSE 1 END AS is_bad
    FROM mining_news
    WHERE title IS NOT NULL
),
days AS (
    SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
),
counts AS (
    SELECT c.as_of, s.commodity,
           count(*) FILTER (WHERE s.d >= c.as_of - 30) AS n,
           coalesce(sum(s.is_bad) FILTER (WHERE s.d >= c.as_of - 30), 0) AS bad,
           count(*) FILTER (WHERE s.d >= c.as_of - 60 AND s.d < c.as_of - 30) AS pn,
           coalesce(sum(s.is_bad) FILTER (WHERE s.d >= c.as_of - 60 AND s.d < c.as_of - 30), 0) AS pbad
    FROM days c JOIN stories s ON s.d >= c.as_of - 60
    GROUP BY c.as_of, s.commodity
),
parts AS (
    SELECT *, max(n) OVER (PARTITION BY as_of) AS mx,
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
    SELECT as_of, commodity,
           n AS last_30_days_total, CAST(bad AS BIGINT) AS last_30_days_bad_news, CAST(round(CAST(CAST(b AS VARCHAR) AS DECIMAL(38, 24)), 1) AS DOUBLE) AS last_30_days_bad_percent,
           pn AS prior_30_days_total, CAST(pbad AS BIGINT) AS prior_30_days_bad_news, CAST(round(CAST(CAST(p AS VARCHAR) AS DECIMAL(38, 24)), 1) AS DOUBLE) AS prior_30_days_bad_percent,
           CAST(round(CAST(CAST(c AS VARCHAR) AS DECIMAL(38, 24)), 1) AS DOUBLE) AS bad_news_percent_change,
           CAST(round(CAST(CAST(f AS VARCHAR) AS DECIMAL(38, 24)), 2) AS DOUBLE) AS news_frequency_factor,
           CAST(round(CAST(CAST((b * 0.6 + greatest(c, 0.0) * 0.2 + 100.0 * f * 0.2)
                 * CASE WHEN n = 1 THEN 0.3 WHEN n = 2 THEN 0.5
                        WHEN q < 0 THEN NULL ELSE 0.6 + 0.4 * sqrt(q) END AS VARCHAR) AS DECIMAL(38, 24)), 1) AS DOUBLE) AS score
    FROM scored
)
SELECT * FROM final
