WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients), a AS (SELECT referral_source, age, record_id FROM p WHERE age IS NOT NULL),
m AS (SELECT referral_source, age, count(*) AS c, min(record_id) AS f FROM a GROUP BY ALL),
mo AS (SELECT referral_source, arg_min(age, (-c, f)) AS mode FROM m GROUP BY ALL)
SELECT p.referral_source, count(p.age)::BIGINT AS n_values, avg(p.age) AS mean, quantile_cont(p.age, 0.5) AS median, any_value(mode) AS mode
FROM p LEFT JOIN mo ON p.referral_source IS NOT DISTINCT FROM mo.referral_source GROUP BY p.referral_source
