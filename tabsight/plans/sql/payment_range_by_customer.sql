WITH b AS (SELECT * REPLACE (CASE WHEN mangoes_kg::VARCHAR ILIKE '%nan' THEN NULL ELSE mangoes_kg END AS mangoes_kg, CASE WHEN payment_rs::VARCHAR ILIKE '%nan' THEN NULL ELSE payment_rs END AS payment_rs) FROM bills)
SELECT customer_code, count(payment_rs)::BIGINT AS n_values,
       CASE WHEN count(payment_rs) >= 3 THEN max(payment_rs) - min(payment_rs) END AS value_range,
       CASE WHEN count(payment_rs) >= 3 THEN 'ok' ELSE 'too_few' END AS status
FROM b GROUP BY customer_code
