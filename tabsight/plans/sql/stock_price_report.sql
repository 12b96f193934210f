WITH q AS (SELECT * REPLACE (CASE WHEN price::VARCHAR ILIKE '%nan' THEN NULL ELSE price END AS price, CASE WHEN open::VARCHAR ILIKE '%nan' THEN NULL ELSE open END AS open, CASE WHEN high::VARCHAR ILIKE '%nan' THEN NULL ELSE high END AS high, CASE WHEN low::VARCHAR ILIKE '%nan' THEN NULL ELSE low END AS low, CASE WHEN chg_pct::VARCHAR ILIKE '%nan' THEN NULL ELSE chg_pct END AS chg_pct) FROM quotes), d AS (SELECT DISTINCT * FROM q)
SELECT ticker, count(*)::BIGINT AS n_rows, avg(price) AS price_mean, var_pop(price) AS price_variance,
       avg(price) FILTER (WHERE lower(trim(day)) = 'wed') AS wednesday_mean,
       avg(price) FILTER (WHERE lower(trim(month)) = 'apr') AS april_mean,
       (count(*) FILTER (WHERE chg_pct < 0))::DOUBLE / count(*) AS loss_probability,
       (count(*) FILTER (WHERE lower(trim(day)) = 'wed' AND chg_pct > 0))::DOUBLE / count(*) AS profit_wednesday_joint,
       CASE WHEN count(*) FILTER (WHERE lower(trim(day)) = 'wed') > 0 THEN
         (count(*) FILTER (WHERE lower(trim(day)) = 'wed' AND chg_pct > 0))::DOUBLE
         / count(*) FILTER (WHERE lower(trim(day)) = 'wed') END AS profit_given_wednesday
FROM d GROUP BY ticker
