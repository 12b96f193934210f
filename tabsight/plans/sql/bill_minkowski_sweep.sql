WITH b AS (SELECT * REPLACE (CASE WHEN mangoes_kg::VARCHAR ILIKE '%nan' THEN NULL ELSE mangoes_kg END AS mangoes_kg, CASE WHEN payment_rs::VARCHAR ILIKE '%nan' THEN NULL ELSE payment_rs END AS payment_rs) FROM bills), r AS (
  SELECT (row_number() OVER (ORDER BY bill_id NULLS FIRST, loaded_at NULLS FIRST, payment_rs NULLS FIRST,
          candies NULLS FIRST, milk_packets NULLS FIRST, mangoes_kg NULLS FIRST) - 1) AS position,
         candies::DOUBLE AS c, mangoes_kg AS m, milk_packets::DOUBLE AS k FROM b),
a AS (SELECT * FROM r WHERE position = 0), z AS (SELECT * FROM r WHERE position = 1)
SELECT p::INT AS p, power(power(abs(a.c - z.c), p) + power(abs(a.m - z.m), p) + power(abs(a.k - z.k), p), 1.0 / p) AS distance
FROM a, z, (SELECT range AS p FROM range(1, 11))
