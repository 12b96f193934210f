WITH b AS (SELECT * REPLACE (CASE WHEN mangoes_kg::VARCHAR ILIKE '%nan' THEN NULL ELSE mangoes_kg END AS mangoes_kg, CASE WHEN payment_rs::VARCHAR ILIKE '%nan' THEN NULL ELSE payment_rs END AS payment_rs) FROM bills), c AS (SELECT candies::DOUBLE AS d0, mangoes_kg AS d1, milk_packets::DOUBLE AS d2 FROM b
          WHERE candies IS NOT NULL AND mangoes_kg IS NOT NULL AND milk_packets IS NOT NULL)
SELECT 0::INT AS dim, count(*)::BIGINT AS n, avg(d0) AS mean, var_pop(d0) AS variance, stddev_pop(d0) AS stddev FROM c
UNION ALL SELECT 1, count(*), avg(d1), var_pop(d1), stddev_pop(d1) FROM c
UNION ALL SELECT 2, count(*), avg(d2), var_pop(d2), stddev_pop(d2) FROM c
