WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients), med AS (SELECT quantile_cont(age::DOUBLE, 0.5) AS m_age, quantile_cont(on_thyroxine::DOUBLE, 0.5) AS m_on_thyroxine, quantile_cont(query_on_thyroxine::DOUBLE, 0.5) AS m_query_on_thyroxine, quantile_cont(on_antithyroid_medication::DOUBLE, 0.5) AS m_on_antithyroid_medication, quantile_cont(sick::DOUBLE, 0.5) AS m_sick, quantile_cont(pregnant::DOUBLE, 0.5) AS m_pregnant, quantile_cont(thyroid_surgery::DOUBLE, 0.5) AS m_thyroid_surgery, quantile_cont(i131_treatment::DOUBLE, 0.5) AS m_i131_treatment, quantile_cont(query_hypothyroid::DOUBLE, 0.5) AS m_query_hypothyroid, quantile_cont(query_hyperthyroid::DOUBLE, 0.5) AS m_query_hyperthyroid, quantile_cont(lithium::DOUBLE, 0.5) AS m_lithium, quantile_cont(goitre::DOUBLE, 0.5) AS m_goitre, quantile_cont(tumor::DOUBLE, 0.5) AS m_tumor, quantile_cont(hypopituitary::DOUBLE, 0.5) AS m_hypopituitary, quantile_cont(psych::DOUBLE, 0.5) AS m_psych, quantile_cont(tsh::DOUBLE, 0.5) AS m_tsh, quantile_cont(t3::DOUBLE, 0.5) AS m_t3, quantile_cont(tt4::DOUBLE, 0.5) AS m_tt4, quantile_cont(t4u::DOUBLE, 0.5) AS m_t4u, quantile_cont(fti::DOUBLE, 0.5) AS m_fti, quantile_cont(tbg::DOUBLE, 0.5) AS m_tbg FROM p), i AS (SELECT record_id, coalesce(age::DOUBLE, m_age) AS age, coalesce(on_thyroxine::DOUBLE, m_on_thyroxine) AS on_thyroxine, coalesce(query_on_thyroxine::DOUBLE, m_query_on_thyroxine) AS query_on_thyroxine, coalesce(on_antithyroid_medication::DOUBLE, m_on_antithyroid_medication) AS on_antithyroid_medication, coalesce(sick::DOUBLE, m_sick) AS sick, coalesce(pregnant::DOUBLE, m_pregnant) AS pregnant, coalesce(thyroid_surgery::DOUBLE, m_thyroid_surgery) AS thyroid_surgery, coalesce(i131_treatment::DOUBLE, m_i131_treatment) AS i131_treatment, coalesce(query_hypothyroid::DOUBLE, m_query_hypothyroid) AS query_hypothyroid, coalesce(query_hyperthyroid::DOUBLE, m_query_hyperthyroid) AS query_hyperthyroid, coalesce(lithium::DOUBLE, m_lithium) AS lithium, coalesce(goitre::DOUBLE, m_goitre) AS goitre, coalesce(tumor::DOUBLE, m_tumor) AS tumor, coalesce(hypopituitary::DOUBLE, m_hypopituitary) AS hypopituitary, coalesce(psych::DOUBLE, m_psych) AS psych, coalesce(tsh::DOUBLE, m_tsh) AS tsh, coalesce(t3::DOUBLE, m_t3) AS t3, coalesce(tt4::DOUBLE, m_tt4) AS tt4, coalesce(t4u::DOUBLE, m_t4u) AS t4u, coalesce(fti::DOUBLE, m_fti) AS fti, coalesce(tbg::DOUBLE, m_tbg) AS tbg FROM p, med), mm AS (SELECT min(age) AS lo_age, max(age) AS hi_age, min(on_thyroxine) AS lo_on_thyroxine, max(on_thyroxine) AS hi_on_thyroxine, min(query_on_thyroxine) AS lo_query_on_thyroxine, max(query_on_thyroxine) AS hi_query_on_thyroxine, min(on_antithyroid_medication) AS lo_on_antithyroid_medication, max(on_antithyroid_medication) AS hi_on_antithyroid_medication, min(sick) AS lo_sick, max(sick) AS hi_sick, min(pregnant) AS lo_pregnant, max(pregnant) AS hi_pregnant, min(thyroid_surgery) AS lo_thyroid_surgery, max(thyroid_surgery) AS hi_thyroid_surgery, min(i131_treatment) AS lo_i131_treatment, max(i131_treatment) AS hi_i131_treatment, min(query_hypothyroid) AS lo_query_hypothyroid, max(query_hypothyroid) AS hi_query_hypothyroid, min(query_hyperthyroid) AS lo_query_hyperthyroid, max(query_hyperthyroid) AS hi_query_hyperthyroid, min(lithium) AS lo_lithium, max(lithium) AS hi_lithium, min(goitre) AS lo_goitre, max(goitre) AS hi_goitre, min(tumor) AS lo_tumor, max(tumor) AS hi_tumor, min(hypopituitary) AS lo_hypopituitary, max(hypopituitary) AS hi_hypopituitary, min(psych) AS lo_psych, max(psych) AS hi_psych, min(tsh) AS lo_tsh, max(tsh) AS hi_tsh, min(t3) AS lo_t3, max(t3) AS hi_t3, min(tt4) AS lo_tt4, max(tt4) AS hi_tt4, min(t4u) AS lo_t4u, max(t4u) AS hi_t4u, min(fti) AS lo_fti, max(fti) AS hi_fti, min(tbg) AS lo_tbg, max(tbg) AS hi_tbg FROM i), s AS (SELECT record_id, CASE WHEN age IS NULL THEN NULL WHEN hi_age = lo_age THEN 0.0 ELSE (age - lo_age) / (hi_age - lo_age) END AS age, CASE WHEN on_thyroxine IS NULL THEN NULL WHEN hi_on_thyroxine = lo_on_thyroxine THEN 0.0 ELSE (on_thyroxine - lo_on_thyroxine) / (hi_on_thyroxine - lo_on_thyroxine) END AS on_thyroxine, CASE WHEN query_on_thyroxine IS NULL THEN NULL WHEN hi_query_on_thyroxine = lo_query_on_thyroxine THEN 0.0 ELSE (query_on_thyroxine - lo_query_on_thyroxine) / (hi_query_on_thyroxine - lo_query_on_thyroxine) END AS query_on_thyroxine, CASE WHEN on_antithyroid_medication IS NULL THEN NULL WHEN hi_on_antithyroid_medication = lo_on_antithyroid_medication THEN 0.0 ELSE (on_antithyroid_medication - lo_on_antithyroid_medication) / (hi_on_antithyroid_medication - lo_on_antithyroid_medication) END AS on_antithyroid_medication, CASE WHEN sick IS NULL THEN NULL WHEN hi_sick = lo_sick THEN 0.0 ELSE (sick - lo_sick) / (hi_sick - lo_sick) END AS sick, CASE WHEN pregnant IS NULL THEN NULL WHEN hi_pregnant = lo_pregnant THEN 0.0 ELSE (pregnant - lo_pregnant) / (hi_pregnant - lo_pregnant) END AS pregnant, CASE WHEN thyroid_surgery IS NULL THEN NULL WHEN hi_thyroid_surgery = lo_thyroid_surgery THEN 0.0 ELSE (thyroid_surgery - lo_thyroid_surgery) / (hi_thyroid_surgery - lo_thyroid_surgery) END AS thyroid_surgery, CASE WHEN i131_treatment IS NULL THEN NULL WHEN hi_i131_treatment = lo_i131_treatment THEN 0.0 ELSE (i131_treatment - lo_i131_treatment) / (hi_i131_treatment - lo_i131_treatment) END AS i131_treatment, CASE WHEN query_hypothyroid IS NULL THEN NULL WHEN hi_query_hypothyroid = lo_query_hypothyroid THEN 0.0 ELSE (query_hypothyroid - lo_query_hypothyroid) / (hi_query_hypothyroid - lo_query_hypothyroid) END AS query_hypothyroid, CASE WHEN query_hyperthyroid IS NULL THEN NULL WHEN hi_query_hyperthyroid = lo_query_hyperthyroid THEN 0.0 ELSE (query_hyperthyroid - lo_query_hyperthyroid) / (hi_query_hyperthyroid - lo_query_hyperthyroid) END AS query_hyperthyroid, CASE WHEN lithium IS NULL THEN NULL WHEN hi_lithium = lo_lithium THEN 0.0 ELSE (lithium - lo_lithium) / (hi_lithium - lo_lithium) END AS lithium, CASE WHEN goitre IS NULL THEN NULL WHEN hi_goitre = lo_goitre THEN 0.0 ELSE (goitre - lo_goitre) / (hi_goitre - lo_goitre) END AS goitre, CASE WHEN tumor IS NULL THEN NULL WHEN hi_tumor = lo_tumor THEN 0.0 ELSE (tumor - lo_tumor) / (hi_tumor - lo_tumor) END AS tumor, CASE WHEN hypopituitary IS NULL THEN NULL WHEN hi_hypopituitary = lo_hypopituitary THEN 0.0 ELSE (hypopituitary - lo_hypopituitary) / (hi_hypopituitary - lo_hypopituitary) END AS hypopituitary, CASE WHEN psych IS NULL THEN NULL WHEN hi_psych = lo_psych THEN 0.0 ELSE (psych - lo_psych) / (hi_psych - lo_psych) END AS psych, CASE WHEN tsh IS NULL THEN NULL WHEN hi_tsh = lo_tsh THEN 0.0 ELSE (tsh - lo_tsh) / (hi_tsh - lo_tsh) END AS tsh, CASE WHEN t3 IS NULL THEN NULL WHEN hi_t3 = lo_t3 THEN 0.0 ELSE (t3 - lo_t3) / (hi_t3 - lo_t3) END AS t3, CASE WHEN tt4 IS NULL THEN NULL WHEN hi_tt4 = lo_tt4 THEN 0.0 ELSE (tt4 - lo_tt4) / (hi_tt4 - lo_tt4) END AS tt4, CASE WHEN t4u IS NULL THEN NULL WHEN hi_t4u = lo_t4u THEN 0.0 ELSE (t4u - lo_t4u) / (hi_t4u - lo_t4u) END AS t4u, CASE WHEN fti IS NULL THEN NULL WHEN hi_fti = lo_fti THEN 0.0 ELSE (fti - lo_fti) / (hi_fti - lo_fti) END AS fti, CASE WHEN tbg IS NULL THEN NULL WHEN hi_tbg = lo_tbg THEN 0.0 ELSE (tbg - lo_tbg) / (hi_tbg - lo_tbg) END AS tbg FROM i, mm)
SELECT 'age' AS column_name, count(age)::BIGINT AS count, avg(age) AS mean, stddev_samp(age) AS std, min(age)::DOUBLE AS min, quantile_cont(age::DOUBLE, 0.25) AS q25, quantile_cont(age::DOUBLE, 0.5) AS q50, quantile_cont(age::DOUBLE, 0.75) AS q75, max(age)::DOUBLE AS max FROM s
UNION ALL SELECT 'on_thyroxine' AS column_name, count(on_thyroxine)::BIGINT AS count, avg(on_thyroxine) AS mean, stddev_samp(on_thyroxine) AS std, min(on_thyroxine)::DOUBLE AS min, quantile_cont(on_thyroxine::DOUBLE, 0.25) AS q25, quantile_cont(on_thyroxine::DOUBLE, 0.5) AS q50, quantile_cont(on_thyroxine::DOUBLE, 0.75) AS q75, max(on_thyroxine)::DOUBLE AS max FROM s
UNION ALL SELECT 'query_on_thyroxine' AS column_name, count(query_on_thyroxine)::BIGINT AS count, avg(query_on_thyroxine) AS mean, stddev_samp(query_on_thyroxine) AS std, min(query_on_thyroxine)::DOUBLE AS min, quantile_cont(query_on_thyroxine::DOUBLE, 0.25) AS q25, quantile_cont(query_on_thyroxine::DOUBLE, 0.5) AS q50, quantile_cont(query_on_thyroxine::DOUBLE, 0.75) AS q75, max(query_on_thyroxine)::DOUBLE AS max FROM s
UNION ALL SELECT 'on_antithyroid_medication' AS column_name, count(on_antithyroid_medication)::BIGINT AS count, avg(on_antithyroid_medication) AS mean, stddev_samp(on_antithyroid_medication) AS std, min(on_antithyroid_medication)::DOUBLE AS min, quantile_cont(on_antithyroid_medication::DOUBLE, 0.25) AS q25, quantile_cont(on_antithyroid_medication::DOUBLE, 0.5) AS q50, quantile_cont(on_antithyroid_medication::DOUBLE, 0.75) AS q75, max(on_antithyroid_medication)::DOUBLE AS max FROM s
UNION ALL SELECT 'sick' AS column_name, count(sick)::BIGINT AS count, avg(sick) AS mean, stddev_samp(sick) AS std, min(sick)::DOUBLE AS min, quantile_cont(sick::DOUBLE, 0.25) AS q25, quantile_cont(sick::DOUBLE, 0.5) AS q50, quantile_cont(sick::DOUBLE, 0.75) AS q75, max(sick)::DOUBLE AS max FROM s
UNION ALL SELECT 'pregnant' AS column_name, count(pregnant)::BIGINT AS count, avg(pregnant) AS mean, stddev_samp(pregnant) AS std, min(pregnant)::DOUBLE AS min, quantile_cont(pregnant::DOUBLE, 0.25) AS q25, quantile_cont(pregnant::DOUBLE, 0.5) AS q50, quantile_cont(pregnant::DOUBLE, 0.75) AS q75, max(pregnant)::DOUBLE AS max FROM s
UNION ALL SELECT 'thyroid_surgery' AS column_name, count(thyroid_surgery)::BIGINT AS count, avg(thyroid_surgery) AS mean, stddev_samp(thyroid_surgery) AS std, min(thyroid_surgery)::DOUBLE AS min, quantile_cont(thyroid_surgery::DOUBLE, 0.25) AS q25, quantile_cont(thyroid_surgery::DOUBLE, 0.5) AS q50, quantile_cont(thyroid_surgery::DOUBLE, 0.75) AS q75, max(thyroid_surgery)::DOUBLE AS max FROM s
UNION ALL SELECT 'i131_treatment' AS column_name, count(i131_treatment)::BIGINT AS count, avg(i131_treatment) AS mean, stddev_samp(i131_treatment) AS std, min(i131_treatment)::DOUBLE AS min, quantile_cont(i131_treatment::DOUBLE, 0.25) AS q25, quantile_cont(i131_treatment::DOUBLE, 0.5) AS q50, quantile_cont(i131_treatment::DOUBLE, 0.75) AS q75, max(i131_treatment)::DOUBLE AS max FROM s
UNION ALL SELECT 'query_hypothyroid' AS column_name, count(query_hypothyroid)::BIGINT AS count, avg(query_hypothyroid) AS mean, stddev_samp(query_hypothyroid) AS std, min(query_hypothyroid)::DOUBLE AS min, quantile_cont(query_hypothyroid::DOUBLE, 0.25) AS q25, quantile_cont(query_hypothyroid::DOUBLE, 0.5) AS q50, quantile_cont(query_hypothyroid::DOUBLE, 0.75) AS q75, max(query_hypothyroid)::DOUBLE AS max FROM s
UNION ALL SELECT 'query_hyperthyroid' AS column_name, count(query_hyperthyroid)::BIGINT AS count, avg(query_hyperthyroid) AS mean, stddev_samp(query_hyperthyroid) AS std, min(query_hyperthyroid)::DOUBLE AS min, quantile_cont(query_hyperthyroid::DOUBLE, 0.25) AS q25, quantile_cont(query_hyperthyroid::DOUBLE, 0.5) AS q50, quantile_cont(query_hyperthyroid::DOUBLE, 0.75) AS q75, max(query_hyperthyroid)::DOUBLE AS max FROM s
UNION ALL SELECT 'lithium' AS column_name, count(lithium)::BIGINT AS count, avg(lithium) AS mean, stddev_samp(lithium) AS std, min(lithium)::DOUBLE AS min, quantile_cont(lithium::DOUBLE, 0.25) AS q25, quantile_cont(lithium::DOUBLE, 0.5) AS q50, quantile_cont(lithium::DOUBLE, 0.75) AS q75, max(lithium)::DOUBLE AS max FROM s
UNION ALL SELECT 'goitre' AS column_name, count(goitre)::BIGINT AS count, avg(goitre) AS mean, stddev_samp(goitre) AS std, min(goitre)::DOUBLE AS min, quantile_cont(goitre::DOUBLE, 0.25) AS q25, quantile_cont(goitre::DOUBLE, 0.5) AS q50, quantile_cont(goitre::DOUBLE, 0.75) AS q75, max(goitre)::DOUBLE AS max FROM s
UNION ALL SELECT 'tumor' AS column_name, count(tumor)::BIGINT AS count, avg(tumor) AS mean, stddev_samp(tumor) AS std, min(tumor)::DOUBLE AS min, quantile_cont(tumor::DOUBLE, 0.25) AS q25, quantile_cont(tumor::DOUBLE, 0.5) AS q50, quantile_cont(tumor::DOUBLE, 0.75) AS q75, max(tumor)::DOUBLE AS max FROM s
UNION ALL SELECT 'hypopituitary' AS column_name, count(hypopituitary)::BIGINT AS count, avg(hypopituitary) AS mean, stddev_samp(hypopituitary) AS std, min(hypopituitary)::DOUBLE AS min, quantile_cont(hypopituitary::DOUBLE, 0.25) AS q25, quantile_cont(hypopituitary::DOUBLE, 0.5) AS q50, quantile_cont(hypopituitary::DOUBLE, 0.75) AS q75, max(hypopituitary)::DOUBLE AS max FROM s
UNION ALL SELECT 'psych' AS column_name, count(psych)::BIGINT AS count, avg(psych) AS mean, stddev_samp(psych) AS std, min(psych)::DOUBLE AS min, quantile_cont(psych::DOUBLE, 0.25) AS q25, quantile_cont(psych::DOUBLE, 0.5) AS q50, quantile_cont(psych::DOUBLE, 0.75) AS q75, max(psych)::DOUBLE AS max FROM s
UNION ALL SELECT 'tsh' AS column_name, count(tsh)::BIGINT AS count, avg(tsh) AS mean, stddev_samp(tsh) AS std, min(tsh)::DOUBLE AS min, quantile_cont(tsh::DOUBLE, 0.25) AS q25, quantile_cont(tsh::DOUBLE, 0.5) AS q50, quantile_cont(tsh::DOUBLE, 0.75) AS q75, max(tsh)::DOUBLE AS max FROM s
UNION ALL SELECT 't3' AS column_name, count(t3)::BIGINT AS count, avg(t3) AS mean, stddev_samp(t3) AS std, min(t3)::DOUBLE AS min, quantile_cont(t3::DOUBLE, 0.25) AS q25, quantile_cont(t3::DOUBLE, 0.5) AS q50, quantile_cont(t3::DOUBLE, 0.75) AS q75, max(t3)::DOUBLE AS max FROM s
UNION ALL SELECT 'tt4' AS column_name, count(tt4)::BIGINT AS count, avg(tt4) AS mean, stddev_samp(tt4) AS std, min(tt4)::DOUBLE AS min, quantile_cont(tt4::DOUBLE, 0.25) AS q25, quantile_cont(tt4::DOUBLE, 0.5) AS q50, quantile_cont(tt4::DOUBLE, 0.75) AS q75, max(tt4)::DOUBLE AS max FROM s
UNION ALL SELECT 't4u' AS column_name, count(t4u)::BIGINT AS count, avg(t4u) AS mean, stddev_samp(t4u) AS std, min(t4u)::DOUBLE AS min, quantile_cont(t4u::DOUBLE, 0.25) AS q25, quantile_cont(t4u::DOUBLE, 0.5) AS q50, quantile_cont(t4u::DOUBLE, 0.75) AS q75, max(t4u)::DOUBLE AS max FROM s
UNION ALL SELECT 'fti' AS column_name, count(fti)::BIGINT AS count, avg(fti) AS mean, stddev_samp(fti) AS std, min(fti)::DOUBLE AS min, quantile_cont(fti::DOUBLE, 0.25) AS q25, quantile_cont(fti::DOUBLE, 0.5) AS q50, quantile_cont(fti::DOUBLE, 0.75) AS q75, max(fti)::DOUBLE AS max FROM s
UNION ALL SELECT 'tbg' AS column_name, count(tbg)::BIGINT AS count, avg(tbg) AS mean, stddev_samp(tbg) AS std, min(tbg)::DOUBLE AS min, quantile_cont(tbg::DOUBLE, 0.25) AS q25, quantile_cont(tbg::DOUBLE, 0.5) AS q50, quantile_cont(tbg::DOUBLE, 0.75) AS q75, max(tbg)::DOUBLE AS max FROM s
