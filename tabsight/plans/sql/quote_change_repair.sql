WITH q AS (
  SELECT DISTINCT ticker, trade_date, price, CASE WHEN chg_pct::VARCHAR ILIKE '%nan%' THEN NULL ELSE chg_pct END AS chg_pct
  FROM quotes
), c AS (
  SELECT *, price / nullif(lag(price) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 AS computed FROM q
)
SELECT ticker, trade_date, price, coalesce(chg_pct, computed) AS chg_pct,
  CASE WHEN chg_pct IS NULL AND computed IS NULL THEN 'missing' WHEN chg_pct IS NULL THEN 'filled'
       WHEN abs(chg_pct - computed) > 0.0001 THEN 'differs' ELSE 'ok' END AS status
FROM c
