WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients)
SELECT 'record_id' AS column_name, count(record_id)::BIGINT AS n_values, quantile_cont(record_id::DOUBLE, 0.25) AS q1, quantile_cont(record_id::DOUBLE, 0.5) AS median, quantile_cont(record_id::DOUBLE, 0.75) AS q3, quantile_cont(record_id::DOUBLE, 0.75) - quantile_cont(record_id::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'age' AS column_name, count(age)::BIGINT AS n_values, quantile_cont(age::DOUBLE, 0.25) AS q1, quantile_cont(age::DOUBLE, 0.5) AS median, quantile_cont(age::DOUBLE, 0.75) AS q3, quantile_cont(age::DOUBLE, 0.75) - quantile_cont(age::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'on_thyroxine' AS column_name, count(on_thyroxine)::BIGINT AS n_values, quantile_cont(on_thyroxine::DOUBLE, 0.25) AS q1, quantile_cont(on_thyroxine::DOUBLE, 0.5) AS median, quantile_cont(on_thyroxine::DOUBLE, 0.75) AS q3, quantile_cont(on_thyroxine::DOUBLE, 0.75) - quantile_cont(on_thyroxine::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'query_on_thyroxine' AS column_name, count(query_on_thyroxine)::BIGINT AS n_values, quantile_cont(query_on_thyroxine::DOUBLE, 0.25) AS q1, quantile_cont(query_on_thyroxine::DOUBLE, 0.5) AS median, quantile_cont(query_on_thyroxine::DOUBLE, 0.75) AS q3, quantile_cont(query_on_thyroxine::DOUBLE, 0.75) - quantile_cont(query_on_thyroxine::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'on_antithyroid_medication' AS column_name, count(on_antithyroid_medication)::BIGINT AS n_values, quantile_cont(on_antithyroid_medication::DOUBLE, 0.25) AS q1, quantile_cont(on_antithyroid_medication::DOUBLE, 0.5) AS median, quantile_cont(on_antithyroid_medication::DOUBLE, 0.75) AS q3, quantile_cont(on_antithyroid_medication::DOUBLE, 0.75) - quantile_cont(on_antithyroid_medication::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'sick' AS column_name, count(sick)::BIGINT AS n_values, quantile_cont(sick::DOUBLE, 0.25) AS q1, quantile_cont(sick::DOUBLE, 0.5) AS median, quantile_cont(sick::DOUBLE, 0.75) AS q3, quantile_cont(sick::DOUBLE, 0.75) - quantile_cont(sick::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'pregnant' AS column_name, count(pregnant)::BIGINT AS n_values, quantile_cont(pregnant::DOUBLE, 0.25) AS q1, quantile_cont(pregnant::DOUBLE, 0.5) AS median, quantile_cont(pregnant::DOUBLE, 0.75) AS q3, quantile_cont(pregnant::DOUBLE, 0.75) - quantile_cont(pregnant::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'thyroid_surgery' AS column_name, count(thyroid_surgery)::BIGINT AS n_values, quantile_cont(thyroid_surgery::DOUBLE, 0.25) AS q1, quantile_cont(thyroid_surgery::DOUBLE, 0.5) AS median, quantile_cont(thyroid_surgery::DOUBLE, 0.75) AS q3, quantile_cont(thyroid_surgery::DOUBLE, 0.75) - quantile_cont(thyroid_surgery::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'i131_treatment' AS column_name, count(i131_treatment)::BIGINT AS n_values, quantile_cont(i131_treatment::DOUBLE, 0.25) AS q1, quantile_cont(i131_treatment::DOUBLE, 0.5) AS median, quantile_cont(i131_treatment::DOUBLE, 0.75) AS q3, quantile_cont(i131_treatment::DOUBLE, 0.75) - quantile_cont(i131_treatment::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'query_hypothyroid' AS column_name, count(query_hypothyroid)::BIGINT AS n_values, quantile_cont(query_hypothyroid::DOUBLE, 0.25) AS q1, quantile_cont(query_hypothyroid::DOUBLE, 0.5) AS median, quantile_cont(query_hypothyroid::DOUBLE, 0.75) AS q3, quantile_cont(query_hypothyroid::DOUBLE, 0.75) - quantile_cont(query_hypothyroid::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'query_hyperthyroid' AS column_name, count(query_hyperthyroid)::BIGINT AS n_values, quantile_cont(query_hyperthyroid::DOUBLE, 0.25) AS q1, quantile_cont(query_hyperthyroid::DOUBLE, 0.5) AS median, quantile_cont(query_hyperthyroid::DOUBLE, 0.75) AS q3, quantile_cont(query_hyperthyroid::DOUBLE, 0.75) - quantile_cont(query_hyperthyroid::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'lithium' AS column_name, count(lithium)::BIGINT AS n_values, quantile_cont(lithium::DOUBLE, 0.25) AS q1, quantile_cont(lithium::DOUBLE, 0.5) AS median, quantile_cont(lithium::DOUBLE, 0.75) AS q3, quantile_cont(lithium::DOUBLE, 0.75) - quantile_cont(lithium::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'goitre' AS column_name, count(goitre)::BIGINT AS n_values, quantile_cont(goitre::DOUBLE, 0.25) AS q1, quantile_cont(goitre::DOUBLE, 0.5) AS median, quantile_cont(goitre::DOUBLE, 0.75) AS q3, quantile_cont(goitre::DOUBLE, 0.75) - quantile_cont(goitre::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'tumor' AS column_name, count(tumor)::BIGINT AS n_values, quantile_cont(tumor::DOUBLE, 0.25) AS q1, quantile_cont(tumor::DOUBLE, 0.5) AS median, quantile_cont(tumor::DOUBLE, 0.75) AS q3, quantile_cont(tumor::DOUBLE, 0.75) - quantile_cont(tumor::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'hypopituitary' AS column_name, count(hypopituitary)::BIGINT AS n_values, quantile_cont(hypopituitary::DOUBLE, 0.25) AS q1, quantile_cont(hypopituitary::DOUBLE, 0.5) AS median, quantile_cont(hypopituitary::DOUBLE, 0.75) AS q3, quantile_cont(hypopituitary::DOUBLE, 0.75) - quantile_cont(hypopituitary::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'psych' AS column_name, count(psych)::BIGINT AS n_values, quantile_cont(psych::DOUBLE, 0.25) AS q1, quantile_cont(psych::DOUBLE, 0.5) AS median, quantile_cont(psych::DOUBLE, 0.75) AS q3, quantile_cont(psych::DOUBLE, 0.75) - quantile_cont(psych::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'tsh' AS column_name, count(tsh)::BIGINT AS n_values, quantile_cont(tsh::DOUBLE, 0.25) AS q1, quantile_cont(tsh::DOUBLE, 0.5) AS median, quantile_cont(tsh::DOUBLE, 0.75) AS q3, quantile_cont(tsh::DOUBLE, 0.75) - quantile_cont(tsh::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 't3' AS column_name, count(t3)::BIGINT AS n_values, quantile_cont(t3::DOUBLE, 0.25) AS q1, quantile_cont(t3::DOUBLE, 0.5) AS median, quantile_cont(t3::DOUBLE, 0.75) AS q3, quantile_cont(t3::DOUBLE, 0.75) - quantile_cont(t3::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'tt4' AS column_name, count(tt4)::BIGINT AS n_values, quantile_cont(tt4::DOUBLE, 0.25) AS q1, quantile_cont(tt4::DOUBLE, 0.5) AS median, quantile_cont(tt4::DOUBLE, 0.75) AS q3, quantile_cont(tt4::DOUBLE, 0.75) - quantile_cont(tt4::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 't4u' AS column_name, count(t4u)::BIGINT AS n_values, quantile_cont(t4u::DOUBLE, 0.25) AS q1, quantile_cont(t4u::DOUBLE, 0.5) AS median, quantile_cont(t4u::DOUBLE, 0.75) AS q3, quantile_cont(t4u::DOUBLE, 0.75) - quantile_cont(t4u::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'fti' AS column_name, count(fti)::BIGINT AS n_values, quantile_cont(fti::DOUBLE, 0.25) AS q1, quantile_cont(fti::DOUBLE, 0.5) AS median, quantile_cont(fti::DOUBLE, 0.75) AS q3, quantile_cont(fti::DOUBLE, 0.75) - quantile_cont(fti::DOUBLE, 0.25) AS iqr FROM p
UNION ALL SELECT 'tbg' AS column_name, count(tbg)::BIGINT AS n_values, quantile_cont(tbg::DOUBLE, 0.25) AS q1, quantile_cont(tbg::DOUBLE, 0.5) AS median, quantile_cont(tbg::DOUBLE, 0.75) AS q3, quantile_cont(tbg::DOUBLE, 0.75) - quantile_cont(tbg::DOUBLE, 0.25) AS iqr FROM p
