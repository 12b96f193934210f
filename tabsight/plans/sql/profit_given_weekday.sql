WITH q AS (SELECT * REPLACE (CASE WHEN price::VARCHAR ILIKE '%nan' THEN NULL ELSE price END AS price, CASE WHEN open::VARCHAR ILIKE '%nan' THEN NULL ELSE open END AS open, CASE WHEN high::VARCHAR ILIKE '%nan' THEN NULL ELSE high END AS high, CASE WHEN low::VARCHAR ILIKE '%nan' THEN NULL ELSE low END AS low, CASE WHEN chg_pct::VARCHAR ILIKE '%nan' THEN NULL ELSE chg_pct END AS chg_pct) FROM quotes), t AS (SELECT ticker, count(*) AS n FROM q GROUP BY ticker),
d AS (SELECT ticker, upper(substr(trim(day), 1, 1)) || lower(substr(trim(day), 2)) AS day, count(*)::BIGINT AS n_day, count(*) FILTER (WHERE chg_pct > 0)::BIGINT AS n_profit
      FROM q WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT d.ticker, day, n_day, n_profit, n_profit::DOUBLE / t.n AS joint, n_profit::DOUBLE / n_day AS conditional
FROM d JOIN t USING (ticker)
