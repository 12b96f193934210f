WITH b AS (SELECT * REPLACE (CASE WHEN mangoes_kg::VARCHAR ILIKE '%nan' THEN NULL ELSE mangoes_kg END AS mangoes_kg, CASE WHEN payment_rs::VARCHAR ILIKE '%nan' THEN NULL ELSE payment_rs END AS payment_rs) FROM bills), c AS (SELECT CASE WHEN payment_rs > 200 THEN 'RICH' ELSE 'POOR' END AS label,
                 avg(candies::DOUBLE) AS d0, avg(mangoes_kg) AS d1, avg(milk_packets::DOUBLE) AS d2 FROM b
          WHERE candies IS NOT NULL AND mangoes_kg IS NOT NULL AND milk_packets IS NOT NULL GROUP BY 1)
SELECT p.label AS label_a, r.label AS label_b,
       sqrt((p.d0 - r.d0) ^ 2 + (p.d1 - r.d1) ^ 2 + (p.d2 - r.d2) ^ 2) AS distance
FROM c p JOIN c r ON p.label = 'POOR' AND r.label = 'RICH'
