WITH b AS (SELECT * REPLACE (CASE WHEN mangoes_kg::VARCHAR ILIKE '%nan' THEN NULL ELSE mangoes_kg END AS mangoes_kg, CASE WHEN payment_rs::VARCHAR ILIKE '%nan' THEN NULL ELSE payment_rs END AS payment_rs) FROM bills)
SELECT count(*)::BIGINT AS n_rows, 3::INT AS n_dims,
       count(*) FILTER (WHERE candies IS NOT NULL AND mangoes_kg IS NOT NULL AND milk_packets IS NOT NULL
                        AND payment_rs IS NOT NULL)::BIGINT AS n_complete
FROM b
