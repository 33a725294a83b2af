-- Exports per partner at four levels of the goods code and three kinds of period.
WITH facts AS (
    SELECT partnercode, reportercode, netwgt, primaryvalue, make_date(refyear, refmonth, 1) AS month,
        repeat('0', greatest(0, 6 - length(CAST(cmdcode AS VARCHAR)))) || CAST(cmdcode AS VARCHAR) AS goods
    FROM trade_flows WHERE flowcode = 'X'
), totals AS (
    SELECT partnercode, code_level, left(goods, code_level) AS code, period_type,
        CAST(date_trunc(period_type, month) AS DATE) AS period_start, sum(netwgt) AS netwgt,
        sum(primaryvalue) AS primaryvalue, count(DISTINCT reportercode) AS reporter_count
    FROM facts, (VALUES (0), (2), (4), (6)) AS levels(code_level), (VALUES ('month'), ('quarter'), ('year')) AS periods(period_type)
    GROUP BY ALL
)
SELECT own.*, CASE WHEN own.code_level = 0 THEN 1.0 ELSE own.primaryvalue / nullif(above.primaryvalue, 0) END AS value_share
FROM totals AS own LEFT JOIN totals AS above
    ON above.partnercode = own.partnercode AND above.period_type = own.period_type AND above.period_start = own.period_start
    AND above.code_level = own.code_level - 2 AND above.code = left(own.code, above.code_level)
