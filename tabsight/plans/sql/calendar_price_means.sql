WITH q AS (SELECT * REPLACE (CASE WHEN price::VARCHAR ILIKE '%nan' THEN NULL ELSE price END AS price, CASE WHEN open::VARCHAR ILIKE '%nan' THEN NULL ELSE open END AS open, CASE WHEN high::VARCHAR ILIKE '%nan' THEN NULL ELSE high END AS high, CASE WHEN low::VARCHAR ILIKE '%nan' THEN NULL ELSE low END AS low, CASE WHEN chg_pct::VARCHAR ILIKE '%nan' THEN NULL ELSE chg_pct END AS chg_pct) FROM quotes)
SELECT ticker, 'day' AS kind, upper(substr(trim(day), 1, 1)) || lower(substr(trim(day), 2)) AS label, count(price)::BIGINT AS n_values, avg(price) AS mean
FROM q WHERE day IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT ticker, 'month', upper(substr(trim(month), 1, 1)) || lower(substr(trim(month), 2)), count(price)::BIGINT, avg(price) FROM q WHERE month IS NOT NULL GROUP BY 1, 2, 3
