WITH b AS (SELECT * REPLACE (CASE WHEN mangoes_kg::VARCHAR ILIKE '%nan' THEN NULL ELSE mangoes_kg END AS mangoes_kg, CASE WHEN payment_rs::VARCHAR ILIKE '%nan' THEN NULL ELSE payment_rs END AS payment_rs) FROM bills), cur AS (
  SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY loaded_at DESC NULLS LAST, payment_rs DESC NULLS LAST,
         candies DESC NULLS LAST, milk_packets DESC NULLS LAST, mangoes_kg DESC NULLS LAST, note DESC NULLS LAST, channel DESC NULLS LAST) = 1),
used AS (SELECT bill_id, candies::DOUBLE AS c, mangoes_kg AS m, milk_packets::DOUBLE AS k,
                CASE WHEN payment_rs > 200 THEN 'RICH' ELSE 'POOR' END AS label
         FROM cur WHERE candies IS NOT NULL AND mangoes_kg IS NOT NULL AND milk_packets IS NOT NULL),
hashed AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || bill_id::VARCHAR), bill_id) AS hr, count(*) OVER () AS n FROM used),
split AS (SELECT bill_id, c, m, k, label, CASE WHEN hr <= (n * 3 + 9) // 10 THEN 'test' ELSE 'train' END AS split FROM hashed)
SELECT bill_id, label, split FROM split
