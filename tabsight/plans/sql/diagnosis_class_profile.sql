WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients), c AS (SELECT * FROM p WHERE tsh IS NOT NULL AND t3 IS NOT NULL AND tt4 IS NOT NULL AND t4u IS NOT NULL AND fti IS NOT NULL)
SELECT diagnosis, 0::INT AS dim, count(*)::BIGINT AS n, avg(tsh) AS centroid, stddev_pop(tsh) AS spread FROM c GROUP BY diagnosis
UNION ALL SELECT diagnosis, 1::INT AS dim, count(*)::BIGINT AS n, avg(t3) AS centroid, stddev_pop(t3) AS spread FROM c GROUP BY diagnosis
UNION ALL SELECT diagnosis, 2::INT AS dim, count(*)::BIGINT AS n, avg(tt4) AS centroid, stddev_pop(tt4) AS spread FROM c GROUP BY diagnosis
UNION ALL SELECT diagnosis, 3::INT AS dim, count(*)::BIGINT AS n, avg(t4u) AS centroid, stddev_pop(t4u) AS spread FROM c GROUP BY diagnosis
UNION ALL SELECT diagnosis, 4::INT AS dim, count(*)::BIGINT AS n, avg(fti) AS centroid, stddev_pop(fti) AS spread FROM c GROUP BY diagnosis
