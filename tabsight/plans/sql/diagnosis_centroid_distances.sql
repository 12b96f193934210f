WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients), c AS (SELECT diagnosis, avg(tsh) AS tsh, avg(t3) AS t3, avg(tt4) AS tt4, avg(t4u) AS t4u, avg(fti) AS fti FROM p WHERE tsh IS NOT NULL AND t3 IS NOT NULL AND tt4 IS NOT NULL AND t4u IS NOT NULL AND fti IS NOT NULL GROUP BY diagnosis)
SELECT a.diagnosis AS label_a, b.diagnosis AS label_b, sqrt((a.tsh - b.tsh) ^ 2 + (a.t3 - b.t3) ^ 2 + (a.tt4 - b.tt4) ^ 2 + (a.t4u - b.t4u) ^ 2 + (a.fti - b.fti) ^ 2) AS distance
FROM c a JOIN c b ON (a.diagnosis IS NULL AND b.diagnosis IS NOT NULL) OR a.diagnosis < b.diagnosis
