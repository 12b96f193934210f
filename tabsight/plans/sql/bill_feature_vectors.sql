WITH b AS (SELECT * REPLACE (CASE WHEN mangoes_kg::VARCHAR ILIKE '%nan' THEN NULL ELSE mangoes_kg END AS mangoes_kg, CASE WHEN payment_rs::VARCHAR ILIKE '%nan' THEN NULL ELSE payment_rs END AS payment_rs) FROM bills)
SELECT bill_id, loaded_at,
       CASE WHEN candies IS NOT NULL AND mangoes_kg IS NOT NULL AND milk_packets IS NOT NULL
            THEN [candies::DOUBLE, mangoes_kg, milk_packets::DOUBLE] END AS features,
       payment_rs AS target
FROM b
