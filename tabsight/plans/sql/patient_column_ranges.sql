WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients)
SELECT 'record_id' AS column_name, min(record_id)::DOUBLE AS min, max(record_id)::DOUBLE AS max FROM p
UNION ALL SELECT 'age' AS column_name, min(age)::DOUBLE AS min, max(age)::DOUBLE AS max FROM p
UNION ALL SELECT 'on_thyroxine' AS column_name, min(on_thyroxine)::DOUBLE AS min, max(on_thyroxine)::DOUBLE AS max FROM p
UNION ALL SELECT 'query_on_thyroxine' AS column_name, min(query_on_thyroxine)::DOUBLE AS min, max(query_on_thyroxine)::DOUBLE AS max FROM p
UNION ALL SELECT 'on_antithyroid_medication' AS column_name, min(on_antithyroid_medication)::DOUBLE AS min, max(on_antithyroid_medication)::DOUBLE AS max FROM p
UNION ALL SELECT 'sick' AS column_name, min(sick)::DOUBLE AS min, max(sick)::DOUBLE AS max FROM p
UNION ALL SELECT 'pregnant' AS column_name, min(pregnant)::DOUBLE AS min, max(pregnant)::DOUBLE AS max FROM p
UNION ALL SELECT 'thyroid_surgery' AS column_name, min(thyroid_surgery)::DOUBLE AS min, max(thyroid_surgery)::DOUBLE AS max FROM p
UNION ALL SELECT 'i131_treatment' AS column_name, min(i131_treatment)::DOUBLE AS min, max(i131_treatment)::DOUBLE AS max FROM p
UNION ALL SELECT 'query_hypothyroid' AS column_name, min(query_hypothyroid)::DOUBLE AS min, max(query_hypothyroid)::DOUBLE AS max FROM p
UNION ALL SELECT 'query_hyperthyroid' AS column_name, min(query_hyperthyroid)::DOUBLE AS min, max(query_hyperthyroid)::DOUBLE AS max FROM p
UNION ALL SELECT 'lithium' AS column_name, min(lithium)::DOUBLE AS min, max(lithium)::DOUBLE AS max FROM p
UNION ALL SELECT 'goitre' AS column_name, min(goitre)::DOUBLE AS min, max(goitre)::DOUBLE AS max FROM p
UNION ALL SELECT 'tumor' AS column_name, min(tumor)::DOUBLE AS min, max(tumor)::DOUBLE AS max FROM p
UNION ALL SELECT 'hypopituitary' AS column_name, min(hypopituitary)::DOUBLE AS min, max(hypopituitary)::DOUBLE AS max FROM p
UNION ALL SELECT 'psych' AS column_name, min(psych)::DOUBLE AS min, max(psych)::DOUBLE AS max FROM p
UNION ALL SELECT 'tsh' AS column_name, min(tsh)::DOUBLE AS min, max(tsh)::DOUBLE AS max FROM p
UNION ALL SELECT 't3' AS column_name, min(t3)::DOUBLE AS min, max(t3)::DOUBLE AS max FROM p
UNION ALL SELECT 'tt4' AS column_name, min(tt4)::DOUBLE AS min, max(tt4)::DOUBLE AS max FROM p
UNION ALL SELECT 't4u' AS column_name, min(t4u)::DOUBLE AS min, max(t4u)::DOUBLE AS max FROM p
UNION ALL SELECT 'fti' AS column_name, min(fti)::DOUBLE AS min, max(fti)::DOUBLE AS max FROM p
UNION ALL SELECT 'tbg' AS column_name, min(tbg)::DOUBLE AS min, max(tbg)::DOUBLE AS max FROM p
