WITH q AS (SELECT * REPLACE (CASE WHEN price::VARCHAR ILIKE '%nan' THEN NULL ELSE price END AS price, CASE WHEN open::VARCHAR ILIKE '%nan' THEN NULL ELSE open END AS open, CASE WHEN high::VARCHAR ILIKE '%nan' THEN NULL ELSE high END AS high, CASE WHEN low::VARCHAR ILIKE '%nan' THEN NULL ELSE low END AS low, CASE WHEN chg_pct::VARCHAR ILIKE '%nan' THEN NULL ELSE chg_pct END AS chg_pct) FROM quotes)
SELECT ticker, count(price)::BIGINT AS n_values, avg(price) AS mean, var_pop(price) AS variance, stddev_pop(price) AS stddev
FROM q GROUP BY ticker
