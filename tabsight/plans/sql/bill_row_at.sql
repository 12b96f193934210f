WITH b AS (SELECT * REPLACE (CASE WHEN mangoes_kg::VARCHAR ILIKE '%nan' THEN NULL ELSE mangoes_kg END AS mangoes_kg, CASE WHEN payment_rs::VARCHAR ILIKE '%nan' THEN NULL ELSE payment_rs END AS payment_rs) FROM bills)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY bill_id NULLS FIRST, loaded_at NULLS FIRST, payment_rs NULLS FIRST,
          candies NULLS FIRST, milk_packets NULLS FIRST, mangoes_kg NULLS FIRST) - 1)::BIGINT AS position,
         bill_id, loaded_at, candies, mangoes_kg, milk_packets, payment_rs FROM b)
WHERE position IN (0, 1)
