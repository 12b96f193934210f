WITH b AS (SELECT * REPLACE (CASE WHEN mangoes_kg::VARCHAR ILIKE '%nan' THEN NULL ELSE mangoes_kg END AS mangoes_kg, CASE WHEN payment_rs::VARCHAR ILIKE '%nan' THEN NULL ELSE payment_rs END AS payment_rs) FROM bills), d AS (SELECT DISTINCT * FROM b WHERE payment_rs IS NOT NULL)
SELECT customer_code, rank, bill_id, loaded_at, payment_rs FROM (
  SELECT customer_code, row_number() OVER (PARTITION BY customer_code ORDER BY payment_rs DESC, bill_id, loaded_at)::INT AS rank,
         bill_id, loaded_at, payment_rs FROM d) WHERE rank <= 3
