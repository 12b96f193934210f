WITH b AS (SELECT * REPLACE (CASE WHEN mangoes_kg::VARCHAR ILIKE '%nan' THEN NULL ELSE mangoes_kg END AS mangoes_kg, CASE WHEN payment_rs::VARCHAR ILIKE '%nan' THEN NULL ELSE payment_rs END AS payment_rs) FROM bills), cur AS (
  SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY loaded_at DESC NULLS LAST, payment_rs DESC NULLS LAST,
         candies DESC NULLS LAST, milk_packets DESC NULLS LAST, mangoes_kg DESC NULLS LAST, note DESC NULLS LAST, channel DESC NULLS LAST) = 1),
used AS (SELECT bill_id, candies::DOUBLE AS c, mangoes_kg AS m, milk_packets::DOUBLE AS k,
                CASE WHEN payment_rs > 200 THEN 'RICH' ELSE 'POOR' END AS label
         FROM cur WHERE candies IS NOT NULL AND mangoes_kg IS NOT NULL AND milk_packets IS NOT NULL),
hashed AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || bill_id::VARCHAR), bill_id) AS hr, count(*) OVER () AS n FROM used),
split AS (SELECT bill_id, c, m, k, label, CASE WHEN hr <= (n * 3 + 9) // 10 THEN 'test' ELSE 'train' END AS split FROM hashed),
nb AS (SELECT q.bill_id, t.bill_id AS neighbour_id, t.label AS neighbour_label,
              sqrt((q.c - t.c) ^ 2 + (q.m - t.m) ^ 2 + (q.k - t.k) ^ 2) AS distance
       FROM split q JOIN split t ON q.split = 'test' AND t.split = 'train'
       QUALIFY row_number() OVER (PARTITION BY q.bill_id ORDER BY distance, t.bill_id) <= 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY bill_id ORDER BY distance, neighbour_id)::INT AS rank FROM nb),
votes AS (SELECT bill_id, neighbour_label, count(*) AS v FROM ranked GROUP BY 1, 2),
pred AS (SELECT bill_id, arg_min(neighbour_label, (-v, neighbour_label)) AS predicted FROM votes GROUP BY 1),
preds AS (SELECT s.bill_id, s.label AS actual, p.predicted FROM split s LEFT JOIN pred p USING (bill_id) WHERE s.split = 'test'), labels AS (SELECT actual AS l FROM preds UNION SELECT predicted FROM preds)
SELECT a.l AS actual, p.l AS predicted,
       (SELECT count(*) FROM preds WHERE preds.actual = a.l AND preds.predicted = p.l)::BIGINT AS n
FROM labels a, labels p
