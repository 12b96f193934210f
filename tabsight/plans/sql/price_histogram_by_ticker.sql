WITH q AS (SELECT * REPLACE (CASE WHEN price::VARCHAR ILIKE '%nan' THEN NULL ELSE price END AS price, CASE WHEN open::VARCHAR ILIKE '%nan' THEN NULL ELSE open END AS open, CASE WHEN high::VARCHAR ILIKE '%nan' THEN NULL ELSE high END AS high, CASE WHEN low::VARCHAR ILIKE '%nan' THEN NULL ELSE low END AS low, CASE WHEN chg_pct::VARCHAR ILIKE '%nan' THEN NULL ELSE chg_pct END AS chg_pct) FROM quotes), v AS (SELECT ticker, price AS x FROM q WHERE price IS NOT NULL),
s AS (SELECT ticker, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY ticker),
edges AS (SELECT ticker, range::INT AS bin, lo + range * ((hi - lo) / 10.0) AS lo_edge,
                 CASE WHEN range = 9 THEN hi ELSE lo + (range + 1) * ((hi - lo) / 10.0) END AS hi_edge
          FROM s, range(10))
SELECT e.ticker, e.bin, e.lo_edge, e.hi_edge,
       count(v.x) FILTER (WHERE v.x >= e.lo_edge AND (v.x < e.hi_edge OR (e.bin = 9 AND v.x <= e.hi_edge)))::BIGINT AS n
FROM edges e LEFT JOIN v ON v.ticker = e.ticker GROUP BY ALL
