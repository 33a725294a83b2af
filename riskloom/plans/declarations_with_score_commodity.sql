-- Each import declaration with the commodity the imports score assigns (DuckDB dialect;
-- the code map is read from the CSV file named at the code_map placeholder).
WITH code_map AS (
    SELECT code, commodity AS code_commodity FROM read_csv('{code_map}', header = true, all_varchar = true)
)
SELECT d.*,
       COALESCE(CASE d.category
                    WHEN 'sunflower' THEN 'Sunflower Oil' WHEN 'other vegetable oils' THEN 'Other Vegetable Oils'
                    WHEN 'barley' THEN 'Barley' WHEN 'buckwheat' THEN 'Buckwheat' WHEN 'cereals' THEN 'Cereals'
                    WHEN 'corn' THEN 'Corn' WHEN 'oats' THEN 'Oats' WHEN 'pasta' THEN 'Pasta'
                    WHEN 'potato' THEN 'Potato' WHEN 'rapeseed' THEN 'Rapeseed' WHEN 'rice' THEN 'Rice'
                    WHEN 'sugar' THEN 'Sugar' WHEN 'tuna' THEN 'Tuna' WHEN 'wheat' THEN 'Wheat'
                    WHEN 'brent' THEN 'Brent' WHEN 'crude_oil_wti' THEN 'Crude Oil (WTI)'
                    WHEN 'baby formula' THEN 'Baby Formula' END,
                m.code_commodity) AS commodity
FROM customs_lines d
LEFT JOIN code_map m ON d.customsitem_8_digits = m.code
