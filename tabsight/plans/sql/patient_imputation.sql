WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients), med AS (SELECT quantile_cont(age::DOUBLE, 0.5) AS m_age, quantile_cont(on_thyroxine::DOUBLE, 0.5) AS m_on_thyroxine, quantile_cont(query_on_thyroxine::DOUBLE, 0.5) AS m_query_on_thyroxine, quantile_cont(on_antithyroid_medication::DOUBLE, 0.5) AS m_on_antithyroid_medication, quantile_cont(sick::DOUBLE, 0.5) AS m_sick, quantile_cont(pregnant::DOUBLE, 0.5) AS m_pregnant, quantile_cont(thyroid_surgery::DOUBLE, 0.5) AS m_thyroid_surgery, quantile_cont(i131_treatment::DOUBLE, 0.5) AS m_i131_treatment, quantile_cont(query_hypothyroid::DOUBLE, 0.5) AS m_query_hypothyroid, quantile_cont(query_hyperthyroid::DOUBLE, 0.5) AS m_query_hyperthyroid, quantile_cont(lithium::DOUBLE, 0.5) AS m_lithium, quantile_cont(goitre::DOUBLE, 0.5) AS m_goitre, quantile_cont(tumor::DOUBLE, 0.5) AS m_tumor, quantile_cont(hypopituitary::DOUBLE, 0.5) AS m_hypopituitary, quantile_cont(psych::DOUBLE, 0.5) AS m_psych, quantile_cont(tsh::DOUBLE, 0.5) AS m_tsh, quantile_cont(t3::DOUBLE, 0.5) AS m_t3, quantile_cont(tt4::DOUBLE, 0.5) AS m_tt4, quantile_cont(t4u::DOUBLE, 0.5) AS m_t4u, quantile_cont(fti::DOUBLE, 0.5) AS m_fti, quantile_cont(tbg::DOUBLE, 0.5) AS m_tbg FROM p), f AS (SELECT record_id, coalesce(age::DOUBLE, m_age) AS age, coalesce(sex, (SELECT sex FROM p WHERE sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1)) AS sex, coalesce(on_thyroxine::DOUBLE, m_on_thyroxine) AS on_thyroxine, coalesce(query_on_thyroxine::DOUBLE, m_query_on_thyroxine) AS query_on_thyroxine, coalesce(on_antithyroid_medication::DOUBLE, m_on_antithyroid_medication) AS on_antithyroid_medication, coalesce(sick::DOUBLE, m_sick) AS sick, coalesce(pregnant::DOUBLE, m_pregnant) AS pregnant, coalesce(thyroid_surgery::DOUBLE, m_thyroid_surgery) AS thyroid_surgery, coalesce(i131_treatment::DOUBLE, m_i131_treatment) AS i131_treatment, coalesce(query_hypothyroid::DOUBLE, m_query_hypothyroid) AS query_hypothyroid, coalesce(query_hyperthyroid::DOUBLE, m_query_hyperthyroid) AS query_hyperthyroid, coalesce(lithium::DOUBLE, m_lithium) AS lithium, coalesce(goitre::DOUBLE, m_goitre) AS goitre, coalesce(tumor::DOUBLE, m_tumor) AS tumor, coalesce(hypopituitary::DOUBLE, m_hypopituitary) AS hypopituitary, coalesce(psych::DOUBLE, m_psych) AS psych, coalesce(tsh_measured, (SELECT tsh_measured FROM p WHERE tsh_measured IS NOT NULL GROUP BY tsh_measured ORDER BY count(*) DESC, tsh_measured LIMIT 1)) AS tsh_measured, coalesce(tsh::DOUBLE, m_tsh) AS tsh, coalesce(t3_measured, (SELECT t3_measured FROM p WHERE t3_measured IS NOT NULL GROUP BY t3_measured ORDER BY count(*) DESC, t3_measured LIMIT 1)) AS t3_measured, coalesce(t3::DOUBLE, m_t3) AS t3, coalesce(tt4_measured, (SELECT tt4_measured FROM p WHERE tt4_measured IS NOT NULL GROUP BY tt4_measured ORDER BY count(*) DESC, tt4_measured LIMIT 1)) AS tt4_measured, coalesce(tt4::DOUBLE, m_tt4) AS tt4, coalesce(t4u_measured, (SELECT t4u_measured FROM p WHERE t4u_measured IS NOT NULL GROUP BY t4u_measured ORDER BY count(*) DESC, t4u_measured LIMIT 1)) AS t4u_measured, coalesce(t4u::DOUBLE, m_t4u) AS t4u, coalesce(fti_measured, (SELECT fti_measured FROM p WHERE fti_measured IS NOT NULL GROUP BY fti_measured ORDER BY count(*) DESC, fti_measured LIMIT 1)) AS fti_measured, coalesce(fti::DOUBLE, m_fti) AS fti, coalesce(tbg_measured, (SELECT tbg_measured FROM p WHERE tbg_measured IS NOT NULL GROUP BY tbg_measured ORDER BY count(*) DESC, tbg_measured LIMIT 1)) AS tbg_measured, coalesce(tbg::DOUBLE, m_tbg) AS tbg, coalesce(referral_source, (SELECT referral_source FROM p WHERE referral_source IS NOT NULL GROUP BY referral_source ORDER BY count(*) DESC, referral_source LIMIT 1)) AS referral_source, coalesce(diagnosis, (SELECT diagnosis FROM p WHERE diagnosis IS NOT NULL GROUP BY diagnosis ORDER BY count(*) DESC, diagnosis LIMIT 1)) AS diagnosis FROM p, med)
SELECT 'record_id' AS column_name, (SELECT count(*) FROM p WHERE record_id IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE record_id IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'age' AS column_name, (SELECT count(*) FROM p WHERE age IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE age IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'sex' AS column_name, (SELECT count(*) FROM p WHERE sex IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE sex IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'on_thyroxine' AS column_name, (SELECT count(*) FROM p WHERE on_thyroxine IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE on_thyroxine IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'query_on_thyroxine' AS column_name, (SELECT count(*) FROM p WHERE query_on_thyroxine IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE query_on_thyroxine IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'on_antithyroid_medication' AS column_name, (SELECT count(*) FROM p WHERE on_antithyroid_medication IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE on_antithyroid_medication IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'sick' AS column_name, (SELECT count(*) FROM p WHERE sick IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE sick IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'pregnant' AS column_name, (SELECT count(*) FROM p WHERE pregnant IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE pregnant IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'thyroid_surgery' AS column_name, (SELECT count(*) FROM p WHERE thyroid_surgery IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE thyroid_surgery IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'i131_treatment' AS column_name, (SELECT count(*) FROM p WHERE i131_treatment IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE i131_treatment IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'query_hypothyroid' AS column_name, (SELECT count(*) FROM p WHERE query_hypothyroid IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE query_hypothyroid IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'query_hyperthyroid' AS column_name, (SELECT count(*) FROM p WHERE query_hyperthyroid IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE query_hyperthyroid IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'lithium' AS column_name, (SELECT count(*) FROM p WHERE lithium IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE lithium IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'goitre' AS column_name, (SELECT count(*) FROM p WHERE goitre IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE goitre IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'tumor' AS column_name, (SELECT count(*) FROM p WHERE tumor IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE tumor IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'hypopituitary' AS column_name, (SELECT count(*) FROM p WHERE hypopituitary IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE hypopituitary IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'psych' AS column_name, (SELECT count(*) FROM p WHERE psych IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE psych IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'tsh_measured' AS column_name, (SELECT count(*) FROM p WHERE tsh_measured IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE tsh_measured IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'tsh' AS column_name, (SELECT count(*) FROM p WHERE tsh IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE tsh IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 't3_measured' AS column_name, (SELECT count(*) FROM p WHERE t3_measured IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE t3_measured IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 't3' AS column_name, (SELECT count(*) FROM p WHERE t3 IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE t3 IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'tt4_measured' AS column_name, (SELECT count(*) FROM p WHERE tt4_measured IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE tt4_measured IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'tt4' AS column_name, (SELECT count(*) FROM p WHERE tt4 IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE tt4 IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 't4u_measured' AS column_name, (SELECT count(*) FROM p WHERE t4u_measured IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE t4u_measured IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 't4u' AS column_name, (SELECT count(*) FROM p WHERE t4u IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE t4u IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'fti_measured' AS column_name, (SELECT count(*) FROM p WHERE fti_measured IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE fti_measured IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'fti' AS column_name, (SELECT count(*) FROM p WHERE fti IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE fti IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'tbg_measured' AS column_name, (SELECT count(*) FROM p WHERE tbg_measured IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE tbg_measured IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'tbg' AS column_name, (SELECT count(*) FROM p WHERE tbg IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE tbg IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'referral_source' AS column_name, (SELECT count(*) FROM p WHERE referral_source IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE referral_source IS NULL)::BIGINT AS n_missing_after
UNION ALL SELECT 'diagnosis' AS column_name, (SELECT count(*) FROM p WHERE diagnosis IS NULL)::BIGINT AS n_missing_before, (SELECT count(*) FROM f WHERE diagnosis IS NULL)::BIGINT AS n_missing_after
