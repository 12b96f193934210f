WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients), q AS (
SELECT 'record_id' AS column_name, quantile_cont(record_id::DOUBLE, 0.25) AS q1, quantile_cont(record_id::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'age' AS column_name, quantile_cont(age::DOUBLE, 0.25) AS q1, quantile_cont(age::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'on_thyroxine' AS column_name, quantile_cont(on_thyroxine::DOUBLE, 0.25) AS q1, quantile_cont(on_thyroxine::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'query_on_thyroxine' AS column_name, quantile_cont(query_on_thyroxine::DOUBLE, 0.25) AS q1, quantile_cont(query_on_thyroxine::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'on_antithyroid_medication' AS column_name, quantile_cont(on_antithyroid_medication::DOUBLE, 0.25) AS q1, quantile_cont(on_antithyroid_medication::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'sick' AS column_name, quantile_cont(sick::DOUBLE, 0.25) AS q1, quantile_cont(sick::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'pregnant' AS column_name, quantile_cont(pregnant::DOUBLE, 0.25) AS q1, quantile_cont(pregnant::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'thyroid_surgery' AS column_name, quantile_cont(thyroid_surgery::DOUBLE, 0.25) AS q1, quantile_cont(thyroid_surgery::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'i131_treatment' AS column_name, quantile_cont(i131_treatment::DOUBLE, 0.25) AS q1, quantile_cont(i131_treatment::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'query_hypothyroid' AS column_name, quantile_cont(query_hypothyroid::DOUBLE, 0.25) AS q1, quantile_cont(query_hypothyroid::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'query_hyperthyroid' AS column_name, quantile_cont(query_hyperthyroid::DOUBLE, 0.25) AS q1, quantile_cont(query_hyperthyroid::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'lithium' AS column_name, quantile_cont(lithium::DOUBLE, 0.25) AS q1, quantile_cont(lithium::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'goitre' AS column_name, quantile_cont(goitre::DOUBLE, 0.25) AS q1, quantile_cont(goitre::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'tumor' AS column_name, quantile_cont(tumor::DOUBLE, 0.25) AS q1, quantile_cont(tumor::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'hypopituitary' AS column_name, quantile_cont(hypopituitary::DOUBLE, 0.25) AS q1, quantile_cont(hypopituitary::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'psych' AS column_name, quantile_cont(psych::DOUBLE, 0.25) AS q1, quantile_cont(psych::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'tsh' AS column_name, quantile_cont(tsh::DOUBLE, 0.25) AS q1, quantile_cont(tsh::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 't3' AS column_name, quantile_cont(t3::DOUBLE, 0.25) AS q1, quantile_cont(t3::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'tt4' AS column_name, quantile_cont(tt4::DOUBLE, 0.25) AS q1, quantile_cont(tt4::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 't4u' AS column_name, quantile_cont(t4u::DOUBLE, 0.25) AS q1, quantile_cont(t4u::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'fti' AS column_name, quantile_cont(fti::DOUBLE, 0.25) AS q1, quantile_cont(fti::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'tbg' AS column_name, quantile_cont(tbg::DOUBLE, 0.25) AS q1, quantile_cont(tbg::DOUBLE, 0.75) AS q3 FROM p),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE record_id < lower_fence OR record_id > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'record_id'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE age < lower_fence OR age > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'age'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE on_thyroxine < lower_fence OR on_thyroxine > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'on_thyroxine'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE query_on_thyroxine < lower_fence OR query_on_thyroxine > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'query_on_thyroxine'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE on_antithyroid_medication < lower_fence OR on_antithyroid_medication > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'on_antithyroid_medication'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE sick < lower_fence OR sick > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'sick'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE pregnant < lower_fence OR pregnant > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'pregnant'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE thyroid_surgery < lower_fence OR thyroid_surgery > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'thyroid_surgery'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE i131_treatment < lower_fence OR i131_treatment > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'i131_treatment'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE query_hypothyroid < lower_fence OR query_hypothyroid > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'query_hypothyroid'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE query_hyperthyroid < lower_fence OR query_hyperthyroid > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'query_hyperthyroid'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE lithium < lower_fence OR lithium > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'lithium'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE goitre < lower_fence OR goitre > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'goitre'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE tumor < lower_fence OR tumor > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'tumor'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE hypopituitary < lower_fence OR hypopituitary > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'hypopituitary'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE psych < lower_fence OR psych > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'psych'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE tsh < lower_fence OR tsh > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'tsh'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE t3 < lower_fence OR t3 > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 't3'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE tt4 < lower_fence OR tt4 > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'tt4'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE t4u < lower_fence OR t4u > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 't4u'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE fti < lower_fence OR fti > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'fti'
UNION ALL SELECT column_name, lower_fence, upper_fence, (SELECT count(*) FROM p WHERE tbg < lower_fence OR tbg > upper_fence)::BIGINT AS n_outliers FROM f WHERE column_name = 'tbg'
