WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients), u AS (SELECT record_id, tsh, t3, tt4, t4u, fti, diagnosis AS label FROM p WHERE tsh IS NOT NULL AND t3 IS NOT NULL AND tt4 IS NOT NULL AND t4u IS NOT NULL AND fti IS NOT NULL AND diagnosis IS NOT NULL),
h AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || record_id::VARCHAR), record_id) AS hr, count(*) OVER () AS n FROM u),
s AS (SELECT *, CASE WHEN hr <= (n * 3 + 9) // 10 THEN 'test' ELSE 'train' END AS split FROM h),
nb AS (SELECT q.record_id, t.label FROM s q JOIN s t ON q.split = 'test' AND t.split = 'train'
  QUALIFY row_number() OVER (PARTITION BY q.record_id ORDER BY sqrt((q.tsh - t.tsh) ^ 2 + (q.t3 - t.t3) ^ 2 + (q.tt4 - t.tt4) ^ 2 + (q.t4u - t.t4u) ^ 2 + (q.fti - t.fti) ^ 2), t.record_id) <= 3),
v AS (SELECT record_id, label, count(*) AS c FROM nb GROUP BY ALL),
pr AS (SELECT record_id, arg_min(label, (-c, label)) AS predicted FROM v GROUP BY ALL)
SELECT s.record_id, s.label AS actual, pr.predicted FROM s LEFT JOIN pr USING (record_id) WHERE s.split = 'test'
