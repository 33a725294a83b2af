-- Daily prices full-joined to the commodity crosswalk on the price feed's name
-- (DuckDB dialect).
SELECT p.symbol,
       CASE WHEN regexp_full_match(p.date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(p.date, '%d/%m/%Y') END AS date,
       p.open, p.high, p.low, p.close, p.commodity AS commodities,
       x.sub_commodity, x.mapped_commodity_name, x.comtrade_hs_names, x.comtrade_hs_codes, x.te_news_commodity
FROM price_history p
FULL OUTER JOIN commodity_crosswalk x ON p.commodity = x.te_commodity_history
