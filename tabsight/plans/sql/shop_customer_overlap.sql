WITH v AS (SELECT DISTINCT shop_id, customer_code FROM bills),
  total AS (SELECT count(DISTINCT customer_code) AS n FROM bills),
  s AS (SELECT shops.shop_id, count(customer_code) AS n FROM shops LEFT JOIN v ON v.shop_id = shops.shop_id GROUP BY ALL),
  shared AS (SELECT a.shop_id AS a, b.shop_id AS b, count(*) AS n FROM v a JOIN v b ON a.customer_code = b.customer_code AND a.shop_id < b.shop_id GROUP BY ALL),
  counts AS (
    SELECT a.shop_id AS shop_a, b.shop_id AS shop_b, coalesce(shared.n, 0) AS f11, a.n - coalesce(shared.n, 0) AS f10,
      b.n - coalesce(shared.n, 0) AS f01, total.n - a.n - b.n + coalesce(shared.n, 0) AS f00
    FROM s a JOIN s b ON a.shop_id < b.shop_id CROSS JOIN total LEFT JOIN shared ON shared.a = a.shop_id AND shared.b = b.shop_id
  )
SELECT *, f11::DOUBLE / nullif(f11 + f10 + f01, 0) AS jaccard, (f11 + f00)::DOUBLE / nullif(f11 + f10 + f01 + f00, 0) AS smc FROM counts
