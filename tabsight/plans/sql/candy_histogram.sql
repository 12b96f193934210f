WITH b AS (SELECT * REPLACE (CASE WHEN mangoes_kg::VARCHAR ILIKE '%nan' THEN NULL ELSE mangoes_kg END AS mangoes_kg, CASE WHEN payment_rs::VARCHAR ILIKE '%nan' THEN NULL ELSE payment_rs END AS payment_rs) FROM bills), v AS (SELECT candies::DOUBLE AS x FROM b WHERE candies::DOUBLE IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi , avg(x) AS mean, var_pop(x) AS variance FROM v),
e AS (SELECT lo, hi, (hi - lo) / 10.0 AS step , mean, variance FROM s),
bins AS (SELECT range::INT AS bin FROM range(10)),
edges AS (SELECT bin, lo + bin * step AS lo_edge, CASE WHEN bin = 9 THEN hi ELSE lo + (bin + 1) * step END AS hi_edge , mean, variance
          FROM bins, e)
SELECT bin, lo_edge, hi_edge,
       (SELECT count(*) FROM v WHERE x >= lo_edge AND (x < hi_edge OR (bin = 9 AND x <= hi_edge)))::BIGINT AS n , mean, variance
FROM edges
