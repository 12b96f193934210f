WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients), s AS (
SELECT 'record_id' AS column_name, count(*) FILTER (WHERE record_id IS NULL)::BIGINT AS n_missing, min(record_id)::DOUBLE AS min, max(record_id)::DOUBLE AS max, avg(record_id) AS mean, var_pop(record_id) AS variance, quantile_cont(record_id::DOUBLE, 0.25) AS q1, quantile_cont(record_id::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL)::BIGINT AS n_missing, min(age)::DOUBLE AS min, max(age)::DOUBLE AS max, avg(age) AS mean, var_pop(age) AS variance, quantile_cont(age::DOUBLE, 0.25) AS q1, quantile_cont(age::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'sex', count(*) FILTER (WHERE sex IS NULL)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM p
UNION ALL SELECT 'on_thyroxine' AS column_name, count(*) FILTER (WHERE on_thyroxine IS NULL)::BIGINT AS n_missing, min(on_thyroxine)::DOUBLE AS min, max(on_thyroxine)::DOUBLE AS max, avg(on_thyroxine) AS mean, var_pop(on_thyroxine) AS variance, quantile_cont(on_thyroxine::DOUBLE, 0.25) AS q1, quantile_cont(on_thyroxine::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'query_on_thyroxine' AS column_name, count(*) FILTER (WHERE query_on_thyroxine IS NULL)::BIGINT AS n_missing, min(query_on_thyroxine)::DOUBLE AS min, max(query_on_thyroxine)::DOUBLE AS max, avg(query_on_thyroxine) AS mean, var_pop(query_on_thyroxine) AS variance, quantile_cont(query_on_thyroxine::DOUBLE, 0.25) AS q1, quantile_cont(query_on_thyroxine::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'on_antithyroid_medication' AS column_name, count(*) FILTER (WHERE on_antithyroid_medication IS NULL)::BIGINT AS n_missing, min(on_antithyroid_medication)::DOUBLE AS min, max(on_antithyroid_medication)::DOUBLE AS max, avg(on_antithyroid_medication) AS mean, var_pop(on_antithyroid_medication) AS variance, quantile_cont(on_antithyroid_medication::DOUBLE, 0.25) AS q1, quantile_cont(on_antithyroid_medication::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'sick' AS column_name, count(*) FILTER (WHERE sick IS NULL)::BIGINT AS n_missing, min(sick)::DOUBLE AS min, max(sick)::DOUBLE AS max, avg(sick) AS mean, var_pop(sick) AS variance, quantile_cont(sick::DOUBLE, 0.25) AS q1, quantile_cont(sick::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'pregnant' AS column_name, count(*) FILTER (WHERE pregnant IS NULL)::BIGINT AS n_missing, min(pregnant)::DOUBLE AS min, max(pregnant)::DOUBLE AS max, avg(pregnant) AS mean, var_pop(pregnant) AS variance, quantile_cont(pregnant::DOUBLE, 0.25) AS q1, quantile_cont(pregnant::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'thyroid_surgery' AS column_name, count(*) FILTER (WHERE thyroid_surgery IS NULL)::BIGINT AS n_missing, min(thyroid_surgery)::DOUBLE AS min, max(thyroid_surgery)::DOUBLE AS max, avg(thyroid_surgery) AS mean, var_pop(thyroid_surgery) AS variance, quantile_cont(thyroid_surgery::DOUBLE, 0.25) AS q1, quantile_cont(thyroid_surgery::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'i131_treatment' AS column_name, count(*) FILTER (WHERE i131_treatment IS NULL)::BIGINT AS n_missing, min(i131_treatment)::DOUBLE AS min, max(i131_treatment)::DOUBLE AS max, avg(i131_treatment) AS mean, var_pop(i131_treatment) AS variance, quantile_cont(i131_treatment::DOUBLE, 0.25) AS q1, quantile_cont(i131_treatment::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'query_hypothyroid' AS column_name, count(*) FILTER (WHERE query_hypothyroid IS NULL)::BIGINT AS n_missing, min(query_hypothyroid)::DOUBLE AS min, max(query_hypothyroid)::DOUBLE AS max, avg(query_hypothyroid) AS mean, var_pop(query_hypothyroid) AS variance, quantile_cont(query_hypothyroid::DOUBLE, 0.25) AS q1, quantile_cont(query_hypothyroid::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'query_hyperthyroid' AS column_name, count(*) FILTER (WHERE query_hyperthyroid IS NULL)::BIGINT AS n_missing, min(query_hyperthyroid)::DOUBLE AS min, max(query_hyperthyroid)::DOUBLE AS max, avg(query_hyperthyroid) AS mean, var_pop(query_hyperthyroid) AS variance, quantile_cont(query_hyperthyroid::DOUBLE, 0.25) AS q1, quantile_cont(query_hyperthyroid::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'lithium' AS column_name, count(*) FILTER (WHERE lithium IS NULL)::BIGINT AS n_missing, min(lithium)::DOUBLE AS min, max(lithium)::DOUBLE AS max, avg(lithium) AS mean, var_pop(lithium) AS variance, quantile_cont(lithium::DOUBLE, 0.25) AS q1, quantile_cont(lithium::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'goitre' AS column_name, count(*) FILTER (WHERE goitre IS NULL)::BIGINT AS n_missing, min(goitre)::DOUBLE AS min, max(goitre)::DOUBLE AS max, avg(goitre) AS mean, var_pop(goitre) AS variance, quantile_cont(goitre::DOUBLE, 0.25) AS q1, quantile_cont(goitre::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'tumor' AS column_name, count(*) FILTER (WHERE tumor IS NULL)::BIGINT AS n_missing, min(tumor)::DOUBLE AS min, max(tumor)::DOUBLE AS max, avg(tumor) AS mean, var_pop(tumor) AS variance, quantile_cont(tumor::DOUBLE, 0.25) AS q1, quantile_cont(tumor::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'hypopituitary' AS column_name, count(*) FILTER (WHERE hypopituitary IS NULL)::BIGINT AS n_missing, min(hypopituitary)::DOUBLE AS min, max(hypopituitary)::DOUBLE AS max, avg(hypopituitary) AS mean, var_pop(hypopituitary) AS variance, quantile_cont(hypopituitary::DOUBLE, 0.25) AS q1, quantile_cont(hypopituitary::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'psych' AS column_name, count(*) FILTER (WHERE psych IS NULL)::BIGINT AS n_missing, min(psych)::DOUBLE AS min, max(psych)::DOUBLE AS max, avg(psych) AS mean, var_pop(psych) AS variance, quantile_cont(psych::DOUBLE, 0.25) AS q1, quantile_cont(psych::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'tsh_measured', count(*) FILTER (WHERE tsh_measured IS NULL)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM p
UNION ALL SELECT 'tsh' AS column_name, count(*) FILTER (WHERE tsh IS NULL)::BIGINT AS n_missing, min(tsh)::DOUBLE AS min, max(tsh)::DOUBLE AS max, avg(tsh) AS mean, var_pop(tsh) AS variance, quantile_cont(tsh::DOUBLE, 0.25) AS q1, quantile_cont(tsh::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 't3_measured', count(*) FILTER (WHERE t3_measured IS NULL)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM p
UNION ALL SELECT 't3' AS column_name, count(*) FILTER (WHERE t3 IS NULL)::BIGINT AS n_missing, min(t3)::DOUBLE AS min, max(t3)::DOUBLE AS max, avg(t3) AS mean, var_pop(t3) AS variance, quantile_cont(t3::DOUBLE, 0.25) AS q1, quantile_cont(t3::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'tt4_measured', count(*) FILTER (WHERE tt4_measured IS NULL)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM p
UNION ALL SELECT 'tt4' AS column_name, count(*) FILTER (WHERE tt4 IS NULL)::BIGINT AS n_missing, min(tt4)::DOUBLE AS min, max(tt4)::DOUBLE AS max, avg(tt4) AS mean, var_pop(tt4) AS variance, quantile_cont(tt4::DOUBLE, 0.25) AS q1, quantile_cont(tt4::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 't4u_measured', count(*) FILTER (WHERE t4u_measured IS NULL)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM p
UNION ALL SELECT 't4u' AS column_name, count(*) FILTER (WHERE t4u IS NULL)::BIGINT AS n_missing, min(t4u)::DOUBLE AS min, max(t4u)::DOUBLE AS max, avg(t4u) AS mean, var_pop(t4u) AS variance, quantile_cont(t4u::DOUBLE, 0.25) AS q1, quantile_cont(t4u::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'fti_measured', count(*) FILTER (WHERE fti_measured IS NULL)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM p
UNION ALL SELECT 'fti' AS column_name, count(*) FILTER (WHERE fti IS NULL)::BIGINT AS n_missing, min(fti)::DOUBLE AS min, max(fti)::DOUBLE AS max, avg(fti) AS mean, var_pop(fti) AS variance, quantile_cont(fti::DOUBLE, 0.25) AS q1, quantile_cont(fti::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'tbg_measured', count(*) FILTER (WHERE tbg_measured IS NULL)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM p
UNION ALL SELECT 'tbg' AS column_name, count(*) FILTER (WHERE tbg IS NULL)::BIGINT AS n_missing, min(tbg)::DOUBLE AS min, max(tbg)::DOUBLE AS max, avg(tbg) AS mean, var_pop(tbg) AS variance, quantile_cont(tbg::DOUBLE, 0.25) AS q1, quantile_cont(tbg::DOUBLE, 0.75) AS q3 FROM p
UNION ALL SELECT 'referral_source', count(*) FILTER (WHERE referral_source IS NULL)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM p
UNION ALL SELECT 'diagnosis', count(*) FILTER (WHERE diagnosis IS NULL)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM p),
k(column_name, position, kind, spark_type) AS (VALUES ('record_id', 0, 'numeric', 'bigint'), ('age', 1, 'numeric', 'double'), ('sex', 2, 'categorical', 'string'), ('on_thyroxine', 3, 'numeric', 'int'), ('query_on_thyroxine', 4, 'numeric', 'int'), ('on_antithyroid_medication', 5, 'numeric', 'int'), ('sick', 6, 'numeric', 'int'), ('pregnant', 7, 'numeric', 'int'), ('thyroid_surgery', 8, 'numeric', 'int'), ('i131_treatment', 9, 'numeric', 'int'), ('query_hypothyroid', 10, 'numeric', 'int'), ('query_hyperthyroid', 11, 'numeric', 'int'), ('lithium', 12, 'numeric', 'int'), ('goitre', 13, 'numeric', 'int'), ('tumor', 14, 'numeric', 'int'), ('hypopituitary', 15, 'numeric', 'int'), ('psych', 16, 'numeric', 'int'), ('tsh_measured', 17, 'categorical', 'string'), ('tsh', 18, 'numeric', 'double'), ('t3_measured', 19, 'categorical', 'string'), ('t3', 20, 'numeric', 'double'), ('tt4_measured', 21, 'categorical', 'string'), ('tt4', 22, 'numeric', 'double'), ('t4u_measured', 23, 'categorical', 'string'), ('t4u', 24, 'numeric', 'double'), ('fti_measured', 25, 'categorical', 'string'), ('fti', 26, 'numeric', 'double'), ('tbg_measured', 27, 'categorical', 'string'), ('tbg', 28, 'numeric', 'double'), ('referral_source', 29, 'categorical', 'string'), ('diagnosis', 30, 'categorical', 'string')),
o AS (SELECT 'record_id' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'record_id' AND (record_id < q1 - 1.5 * (q3 - q1) OR record_id > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'age' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'age' AND (age < q1 - 1.5 * (q3 - q1) OR age > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'on_thyroxine' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'on_thyroxine' AND (on_thyroxine < q1 - 1.5 * (q3 - q1) OR on_thyroxine > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'query_on_thyroxine' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'query_on_thyroxine' AND (query_on_thyroxine < q1 - 1.5 * (q3 - q1) OR query_on_thyroxine > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'on_antithyroid_medication' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'on_antithyroid_medication' AND (on_antithyroid_medication < q1 - 1.5 * (q3 - q1) OR on_antithyroid_medication > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'sick' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'sick' AND (sick < q1 - 1.5 * (q3 - q1) OR sick > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'pregnant' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'pregnant' AND (pregnant < q1 - 1.5 * (q3 - q1) OR pregnant > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'thyroid_surgery' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'thyroid_surgery' AND (thyroid_surgery < q1 - 1.5 * (q3 - q1) OR thyroid_surgery > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'i131_treatment' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'i131_treatment' AND (i131_treatment < q1 - 1.5 * (q3 - q1) OR i131_treatment > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'query_hypothyroid' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'query_hypothyroid' AND (query_hypothyroid < q1 - 1.5 * (q3 - q1) OR query_hypothyroid > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'query_hyperthyroid' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'query_hyperthyroid' AND (query_hyperthyroid < q1 - 1.5 * (q3 - q1) OR query_hyperthyroid > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'lithium' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'lithium' AND (lithium < q1 - 1.5 * (q3 - q1) OR lithium > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'goitre' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'goitre' AND (goitre < q1 - 1.5 * (q3 - q1) OR goitre > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'tumor' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'tumor' AND (tumor < q1 - 1.5 * (q3 - q1) OR tumor > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'hypopituitary' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'hypopituitary' AND (hypopituitary < q1 - 1.5 * (q3 - q1) OR hypopituitary > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'psych' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'psych' AND (psych < q1 - 1.5 * (q3 - q1) OR psych > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'tsh' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'tsh' AND (tsh < q1 - 1.5 * (q3 - q1) OR tsh > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 't3' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 't3' AND (t3 < q1 - 1.5 * (q3 - q1) OR t3 > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'tt4' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'tt4' AND (tt4 < q1 - 1.5 * (q3 - q1) OR tt4 > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 't4u' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 't4u' AND (t4u < q1 - 1.5 * (q3 - q1) OR t4u > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'fti' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'fti' AND (fti < q1 - 1.5 * (q3 - q1) OR fti > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out
UNION ALL SELECT 'tbg' AS column_name, (SELECT count(*) FROM p, s WHERE s.column_name = 'tbg' AND (tbg < q1 - 1.5 * (q3 - q1) OR tbg > q3 + 1.5 * (q3 - q1)))::BIGINT AS n_out)
SELECT s.column_name, spark_type, kind, CASE WHEN kind = 'categorical' THEN 'one-hot' END AS encoding, n_missing, min, max, mean, variance, q1, q3,
  CASE WHEN kind = 'numeric' THEN coalesce(n_out, 0) END AS n_outliers
FROM s JOIN k USING (column_name) LEFT JOIN o USING (column_name)
