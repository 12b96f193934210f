WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients)
SELECT 'record_id' AS column_name, coalesce(bool_and(coalesce(record_id::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'age' AS column_name, coalesce(bool_and(coalesce(age::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'on_thyroxine' AS column_name, coalesce(bool_and(coalesce(on_thyroxine::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'query_on_thyroxine' AS column_name, coalesce(bool_and(coalesce(query_on_thyroxine::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'on_antithyroid_medication' AS column_name, coalesce(bool_and(coalesce(on_antithyroid_medication::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'sick' AS column_name, coalesce(bool_and(coalesce(sick::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'pregnant' AS column_name, coalesce(bool_and(coalesce(pregnant::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'thyroid_surgery' AS column_name, coalesce(bool_and(coalesce(thyroid_surgery::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'i131_treatment' AS column_name, coalesce(bool_and(coalesce(i131_treatment::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'query_hypothyroid' AS column_name, coalesce(bool_and(coalesce(query_hypothyroid::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'query_hyperthyroid' AS column_name, coalesce(bool_and(coalesce(query_hyperthyroid::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'lithium' AS column_name, coalesce(bool_and(coalesce(lithium::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'goitre' AS column_name, coalesce(bool_and(coalesce(goitre::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'tumor' AS column_name, coalesce(bool_and(coalesce(tumor::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'hypopituitary' AS column_name, coalesce(bool_and(coalesce(hypopituitary::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'psych' AS column_name, coalesce(bool_and(coalesce(psych::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'tsh' AS column_name, coalesce(bool_and(coalesce(tsh::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 't3' AS column_name, coalesce(bool_and(coalesce(t3::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'tt4' AS column_name, coalesce(bool_and(coalesce(tt4::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 't4u' AS column_name, coalesce(bool_and(coalesce(t4u::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'fti' AS column_name, coalesce(bool_and(coalesce(fti::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
UNION ALL SELECT 'tbg' AS column_name, coalesce(bool_and(coalesce(tbg::DOUBLE IN (0, 1), false)), true) AS is_binary FROM p
