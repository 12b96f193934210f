WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients)
SELECT diagnosis, 'tsh' AS hormone, count(tsh)::BIGINT AS n_values, avg(tsh) AS mean, var_pop(tsh) AS variance, stddev_pop(tsh) AS stddev FROM p GROUP BY diagnosis
UNION ALL SELECT diagnosis, 't3' AS hormone, count(t3)::BIGINT AS n_values, avg(t3) AS mean, var_pop(t3) AS variance, stddev_pop(t3) AS stddev FROM p GROUP BY diagnosis
UNION ALL SELECT diagnosis, 'tt4' AS hormone, count(tt4)::BIGINT AS n_values, avg(tt4) AS mean, var_pop(tt4) AS variance, stddev_pop(tt4) AS stddev FROM p GROUP BY diagnosis
UNION ALL SELECT diagnosis, 't4u' AS hormone, count(t4u)::BIGINT AS n_values, avg(t4u) AS mean, var_pop(t4u) AS variance, stddev_pop(t4u) AS stddev FROM p GROUP BY diagnosis
UNION ALL SELECT diagnosis, 'fti' AS hormone, count(fti)::BIGINT AS n_values, avg(fti) AS mean, var_pop(fti) AS variance, stddev_pop(fti) AS stddev FROM p GROUP BY diagnosis
UNION ALL SELECT diagnosis, 'tbg' AS hormone, count(tbg)::BIGINT AS n_values, avg(tbg) AS mean, var_pop(tbg) AS variance, stddev_pop(tbg) AS stddev FROM p GROUP BY diagnosis
