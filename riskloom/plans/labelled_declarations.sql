-- Every import declaration with a month date, a commodity label and the origin
-- country's name (DuckDB dialect; the code map and country names are read from the
-- CSV files named at the code_map and country_names placeholders).
WITH code_map AS (
    SELECT code, commodity AS code_commodity FROM read_csv('{code_map}', header = true, all_varchar = true)
),
names AS (
    SELECT code AS cc, name AS country_name FROM read_csv('{country_names}', header = true, all_varchar = true)
)
SELECT d.*,
       CAST(try_strptime(d.year || '-' || d.month || '-1', '%Y-%m-%d') AS TIMESTAMP) AS report_date,
       COALESCE(CASE d.category
                    WHEN 'sunflower' THEN 'Sunflower Oil' WHEN 'other vegetable oils' THEN 'Other Vegetable Oils'
                    WHEN 'barley' THEN 'Barley' WHEN 'buckwheat' THEN 'Buckwheat' WHEN 'cereals' THEN 'Cereals'
                    WHEN 'corn' THEN 'Corn' WHEN 'oats' THEN 'Oats' WHEN 'pasta' THEN 'Pasta'
                    WHEN 'potato' THEN 'Potato' WHEN 'rapeseed' THEN 'Rapeseed' WHEN 'rice' THEN 'Rice'
                    WHEN 'sugar' THEN 'Sugar' WHEN 'tuna' THEN 'Tuna' WHEN 'wheat' THEN 'Wheat'
                    WHEN 'brent' THEN 'Brent' WHEN 'crude_oil_wti' THEN 'Crude Oil (WTI)'
                    WHEN 'baby formula' THEN 'Baby Formula' END,
                m.code_commodity) AS commodity,
       COALESCE(n.country_name, d.origin_country) AS country
FROM customs_lines d
LEFT JOIN code_map m ON d.customsitem_8_digits = m.code
LEFT JOIN names n ON d.origin_country = n.cc
