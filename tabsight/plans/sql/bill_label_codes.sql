WITH b AS (SELECT * REPLACE (CASE WHEN mangoes_kg::VARCHAR ILIKE '%nan' THEN NULL ELSE mangoes_kg END AS mangoes_kg, CASE WHEN payment_rs::VARCHAR ILIKE '%nan' THEN NULL ELSE payment_rs END AS payment_rs) FROM bills)
SELECT bill_id, loaded_at, payment_rs, CASE WHEN payment_rs > 200 THEN 1 ELSE 0 END::INT AS is_rich FROM b
