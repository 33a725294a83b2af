-- Mining news articles typed, every column but the ids, which follow the date text
-- order (DuckDB dialect).
SELECT title, link, description,
       CASE WHEN pub_date IS NOT NULL THEN strptime(pub_date, '%d/%m/%Y') END AS date,
       article_text, commodity, tag, confidence AS tag_confidence
FROM mining_news
