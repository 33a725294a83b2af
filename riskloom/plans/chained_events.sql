-- Chains of events at one place, each event at most seven days after the one before.
WITH events AS (
    SELECT DISTINCT * FROM event_records
    WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND try_cast(date AS DATE) IS NOT NULL
), spaced AS (
    SELECT *, CAST(date AS DATE) AS day,
        CAST(date AS DATE) - lag(CAST(date AS DATE)) OVER (PARTITION BY location, location_country_name ORDER BY date) AS pause
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > 7) OVER (
        PARTITION BY location, location_country_name ORDER BY day) AS chain
    FROM spaced
)
SELECT location, location_country_name, min(day) AS first_day, max(day) AS last_day, count(*) AS event_count,
    count(*) FILTER (WHERE lower(category) = 'conflict') AS conflict_count,
    count(DISTINCT action_cameo_code_level_0_name) AS kind_count
FROM numbered GROUP BY location, location_country_name, chain
