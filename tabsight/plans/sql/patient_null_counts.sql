WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients)
SELECT 'record_id' AS column_name, count(*) FILTER (WHERE record_id IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'sex' AS column_name, count(*) FILTER (WHERE sex IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'on_thyroxine' AS column_name, count(*) FILTER (WHERE on_thyroxine IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'query_on_thyroxine' AS column_name, count(*) FILTER (WHERE query_on_thyroxine IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'on_antithyroid_medication' AS column_name, count(*) FILTER (WHERE on_antithyroid_medication IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'sick' AS column_name, count(*) FILTER (WHERE sick IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'pregnant' AS column_name, count(*) FILTER (WHERE pregnant IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'thyroid_surgery' AS column_name, count(*) FILTER (WHERE thyroid_surgery IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'i131_treatment' AS column_name, count(*) FILTER (WHERE i131_treatment IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'query_hypothyroid' AS column_name, count(*) FILTER (WHERE query_hypothyroid IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'query_hyperthyroid' AS column_name, count(*) FILTER (WHERE query_hyperthyroid IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'lithium' AS column_name, count(*) FILTER (WHERE lithium IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'goitre' AS column_name, count(*) FILTER (WHERE goitre IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'tumor' AS column_name, count(*) FILTER (WHERE tumor IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'hypopituitary' AS column_name, count(*) FILTER (WHERE hypopituitary IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'psych' AS column_name, count(*) FILTER (WHERE psych IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'tsh_measured' AS column_name, count(*) FILTER (WHERE tsh_measured IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'tsh' AS column_name, count(*) FILTER (WHERE tsh IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 't3_measured' AS column_name, count(*) FILTER (WHERE t3_measured IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 't3' AS column_name, count(*) FILTER (WHERE t3 IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'tt4_measured' AS column_name, count(*) FILTER (WHERE tt4_measured IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'tt4' AS column_name, count(*) FILTER (WHERE tt4 IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 't4u_measured' AS column_name, count(*) FILTER (WHERE t4u_measured IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 't4u' AS column_name, count(*) FILTER (WHERE t4u IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'fti_measured' AS column_name, count(*) FILTER (WHERE fti_measured IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'fti' AS column_name, count(*) FILTER (WHERE fti IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'tbg_measured' AS column_name, count(*) FILTER (WHERE tbg_measured IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'tbg' AS column_name, count(*) FILTER (WHERE tbg IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'referral_source' AS column_name, count(*) FILTER (WHERE referral_source IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
UNION ALL SELECT 'diagnosis' AS column_name, count(*) FILTER (WHERE diagnosis IS NULL)::BIGINT AS n_missing, count(*)::BIGINT AS n_rows FROM p
