-- Display name of every raw commodity slug of the two news feeds (DuckDB dialect).
WITH slugs AS (
    SELECT commodity AS raw_slug FROM news_archive
    UNION
    SELECT id FROM news_tagged
)
SELECT raw_slug,
       CASE lower(replace(raw_slug, '-', ' '))
           WHEN 'lpg' THEN 'LPG' WHEN 'rapeseed oil' THEN 'Rapeseed' WHEN 'brent crude oil' THEN 'Brent'
           WHEN 'cement' THEN 'Cement' WHEN 'steel' THEN 'Steel' WHEN 'iron ore' THEN 'Iron Ore'
           WHEN 'bitumen' THEN 'Bitumen' WHEN 'urea' THEN 'Urea'
           ELSE array_to_string(list_transform(string_split(replace(raw_slug, '-', ' '), ' '),
                                               lambda w: upper(w[1:1]) || lower(w[2:])), ' ')
       END AS display_name
FROM slugs
