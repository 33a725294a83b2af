-- Monthly production, consumption and total supply per oil product and area
-- (DuckDB dialect; oil_balances registered as a view).
WITH rows AS (
    SELECT energy_product, ref_area, flow_breakdown, obs_value,
           CAST(CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(date, '%d/%m/%Y') END AS DATE) AS report_date
    FROM oil_balances
    WHERE obs_value IS NOT NULL
      AND starts_with(unit_description, 'Thousand Barrels per day')
      AND energy_product IN ('CRUDEOIL', 'JETKERO', 'GASDIES', 'LPG', 'GASOLINE')
      AND flow_breakdown IN ('INDPROD', 'REFGROUT', 'TOTIMPSB', 'STOCKCH', 'OSOURCES', 'TOTDEMO')
),
agg AS (
    SELECT energy_product, ref_area, report_date,
           SUM(CASE WHEN (energy_product = 'CRUDEOIL' AND flow_breakdown = 'INDPROD')
                      OR (energy_product <> 'CRUDEOIL' AND flow_breakdown = 'REFGROUT')
                    THEN obs_value ELSE 0 END) AS production,
           SUM(CASE WHEN flow_breakdown = 'TOTDEMO' THEN obs_value ELSE 0 END) AS consumption,
           SUM(CASE WHEN flow_breakdown = 'TOTIMPSB' THEN obs_value ELSE 0 END) AS imports,
           SUM(CASE WHEN flow_breakdown = 'STOCKCH' THEN obs_value ELSE 0 END) AS stock_change
    FROM rows WHERE report_date >= DATE '2024-01-01'
    GROUP BY 1, 2, 3
),
long AS (
    SELECT energy_product, ref_area, report_date, 'Production' AS attribute_description, production AS value FROM agg
    UNION ALL SELECT energy_product, ref_area, report_date, 'Domestic Consumption', consumption FROM agg
    UNION ALL SELECT energy_product, ref_area, report_date, 'Total Supply', production + imports + stock_change FROM agg
)
SELECT CASE energy_product WHEN 'CRUDEOIL' THEN 'Crude Oil' WHEN 'JETKERO' THEN 'Jet Fuel'
            WHEN 'GASDIES' THEN 'Diesel' WHEN 'LPG' THEN 'LPG' WHEN 'GASOLINE' THEN 'Gasoline' END
         AS commodity_description,
       ref_area AS country_name, report_date, attribute_description, value
FROM long
