WITH q AS (SELECT * REPLACE (CASE WHEN price::VARCHAR ILIKE '%nan' THEN NULL ELSE price END AS price, CASE WHEN open::VARCHAR ILIKE '%nan' THEN NULL ELSE open END AS open, CASE WHEN high::VARCHAR ILIKE '%nan' THEN NULL ELSE high END AS high, CASE WHEN low::VARCHAR ILIKE '%nan' THEN NULL ELSE low END AS low, CASE WHEN chg_pct::VARCHAR ILIKE '%nan' THEN NULL ELSE chg_pct END AS chg_pct) FROM quotes)
SELECT ticker, trade_date, upper(substr(trim(day), 1, 1)) || lower(substr(trim(day), 2)) AS day, upper(substr(trim(month), 1, 1)) || lower(substr(trim(month), 2)) AS month, price, open, high, low, volume, chg_pct
FROM q QUALIFY row_number() OVER (PARTITION BY ticker, trade_date
  ORDER BY volume DESC NULLS LAST, price DESC NULLS LAST, chg_pct DESC NULLS LAST) = 1
