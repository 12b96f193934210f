WITH b AS (SELECT * REPLACE (CASE WHEN mangoes_kg::VARCHAR ILIKE '%nan' THEN NULL ELSE mangoes_kg END AS mangoes_kg, CASE WHEN payment_rs::VARCHAR ILIKE '%nan' THEN NULL ELSE payment_rs END AS payment_rs) FROM bills)
SELECT shop_id, count(payment_rs)::BIGINT AS n_values, avg(payment_rs) AS mean, var_pop(payment_rs) AS variance,
       stddev_pop(payment_rs) AS stddev
FROM b GROUP BY shop_id
