WITH b AS (SELECT * REPLACE (CASE WHEN mangoes_kg::VARCHAR ILIKE '%nan' THEN NULL ELSE mangoes_kg END AS mangoes_kg, CASE WHEN payment_rs::VARCHAR ILIKE '%nan' THEN NULL ELSE payment_rs END AS payment_rs) FROM bills),
cur AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY loaded_at DESC NULLS LAST,
        payment_rs DESC NULLS LAST, candies DESC NULLS LAST, milk_packets DESC NULLS LAST, mangoes_kg DESC NULLS LAST,
        note DESC NULLS LAST, channel DESC NULLS LAST) = 1)
SELECT bill_id, customer_code, loaded_at, payment_rs, CASE WHEN payment_rs > 200 THEN 'RICH' ELSE 'POOR' END AS customer_category FROM cur
