WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients), mm AS (SELECT min(age::DOUBLE) AS lo_age, max(age::DOUBLE) AS hi_age, min(on_thyroxine::DOUBLE) AS lo_on_thyroxine, max(on_thyroxine::DOUBLE) AS hi_on_thyroxine, min(query_on_thyroxine::DOUBLE) AS lo_query_on_thyroxine, max(query_on_thyroxine::DOUBLE) AS hi_query_on_thyroxine, min(on_antithyroid_medication::DOUBLE) AS lo_on_antithyroid_medication, max(on_antithyroid_medication::DOUBLE) AS hi_on_antithyroid_medication, min(sick::DOUBLE) AS lo_sick, max(sick::DOUBLE) AS hi_sick, min(pregnant::DOUBLE) AS lo_pregnant, max(pregnant::DOUBLE) AS hi_pregnant, min(thyroid_surgery::DOUBLE) AS lo_thyroid_surgery, max(thyroid_surgery::DOUBLE) AS hi_thyroid_surgery, min(i131_treatment::DOUBLE) AS lo_i131_treatment, max(i131_treatment::DOUBLE) AS hi_i131_treatment, min(query_hypothyroid::DOUBLE) AS lo_query_hypothyroid, max(query_hypothyroid::DOUBLE) AS hi_query_hypothyroid, min(query_hyperthyroid::DOUBLE) AS lo_query_hyperthyroid, max(query_hyperthyroid::DOUBLE) AS hi_query_hyperthyroid, min(lithium::DOUBLE) AS lo_lithium, max(lithium::DOUBLE) AS hi_lithium, min(goitre::DOUBLE) AS lo_goitre, max(goitre::DOUBLE) AS hi_goitre, min(tumor::DOUBLE) AS lo_tumor, max(tumor::DOUBLE) AS hi_tumor, min(hypopituitary::DOUBLE) AS lo_hypopituitary, max(hypopituitary::DOUBLE) AS hi_hypopituitary, min(psych::DOUBLE) AS lo_psych, max(psych::DOUBLE) AS hi_psych, min(tsh::DOUBLE) AS lo_tsh, max(tsh::DOUBLE) AS hi_tsh, min(t3::DOUBLE) AS lo_t3, max(t3::DOUBLE) AS hi_t3, min(tt4::DOUBLE) AS lo_tt4, max(tt4::DOUBLE) AS hi_tt4, min(t4u::DOUBLE) AS lo_t4u, max(t4u::DOUBLE) AS hi_t4u, min(fti::DOUBLE) AS lo_fti, max(fti::DOUBLE) AS hi_fti, min(tbg::DOUBLE) AS lo_tbg, max(tbg::DOUBLE) AS hi_tbg FROM p)
SELECT record_id, CASE WHEN age IS NULL THEN NULL WHEN hi_age = lo_age THEN 0.0 ELSE (age - lo_age) / (hi_age - lo_age) END AS age, CASE WHEN on_thyroxine IS NULL THEN NULL WHEN hi_on_thyroxine = lo_on_thyroxine THEN 0.0 ELSE (on_thyroxine - lo_on_thyroxine) / (hi_on_thyroxine - lo_on_thyroxine) END AS on_thyroxine, CASE WHEN query_on_thyroxine IS NULL THEN NULL WHEN hi_query_on_thyroxine = lo_query_on_thyroxine THEN 0.0 ELSE (query_on_thyroxine - lo_query_on_thyroxine) / (hi_query_on_thyroxine - lo_query_on_thyroxine) END AS query_on_thyroxine, CASE WHEN on_antithyroid_medication IS NULL THEN NULL WHEN hi_on_antithyroid_medication = lo_on_antithyroid_medication THEN 0.0 ELSE (on_antithyroid_medication - lo_on_antithyroid_medication) / (hi_on_antithyroid_medication - lo_on_antithyroid_medication) END AS on_antithyroid_medication, CASE WHEN sick IS NULL THEN NULL WHEN hi_sick = lo_sick THEN 0.0 ELSE (sick - lo_sick) / (hi_sick - lo_sick) END AS sick, CASE WHEN pregnant IS NULL THEN NULL WHEN hi_pregnant = lo_pregnant THEN 0.0 ELSE (pregnant - lo_pregnant) / (hi_pregnant - lo_pregnant) END AS pregnant, CASE WHEN thyroid_surgery IS NULL THEN NULL WHEN hi_thyroid_surgery = lo_thyroid_surgery THEN 0.0 ELSE (thyroid_surgery - lo_thyroid_surgery) / (hi_thyroid_surgery - lo_thyroid_surgery) END AS thyroid_surgery, CASE WHEN i131_treatment IS NULL THEN NULL WHEN hi_i131_treatment = lo_i131_treatment THEN 0.0 ELSE (i131_treatment - lo_i131_treatment) / (hi_i131_treatment - lo_i131_treatment) END AS i131_treatment, CASE WHEN query_hypothyroid IS NULL THEN NULL WHEN hi_query_hypothyroid = lo_query_hypothyroid THEN 0.0 ELSE (query_hypothyroid - lo_query_hypothyroid) / (hi_query_hypothyroid - lo_query_hypothyroid) END AS query_hypothyroid, CASE WHEN query_hyperthyroid IS NULL THEN NULL WHEN hi_query_hyperthyroid = lo_query_hyperthyroid THEN 0.0 ELSE (query_hyperthyroid - lo_query_hyperthyroid) / (hi_query_hyperthyroid - lo_query_hyperthyroid) END AS query_hyperthyroid, CASE WHEN lithium IS NULL THEN NULL WHEN hi_lithium = lo_lithium THEN 0.0 ELSE (lithium - lo_lithium) / (hi_lithium - lo_lithium) END AS lithium, CASE WHEN goitre IS NULL THEN NULL WHEN hi_goitre = lo_goitre THEN 0.0 ELSE (goitre - lo_goitre) / (hi_goitre - lo_goitre) END AS goitre, CASE WHEN tumor IS NULL THEN NULL WHEN hi_tumor = lo_tumor THEN 0.0 ELSE (tumor - lo_tumor) / (hi_tumor - lo_tumor) END AS tumor, CASE WHEN hypopituitary IS NULL THEN NULL WHEN hi_hypopituitary = lo_hypopituitary THEN 0.0 ELSE (hypopituitary - lo_hypopituitary) / (hi_hypopituitary - lo_hypopituitary) END AS hypopituitary, CASE WHEN psych IS NULL THEN NULL WHEN hi_psych = lo_psych THEN 0.0 ELSE (psych - lo_psych) / (hi_psych - lo_psych) END AS psych, CASE WHEN tsh IS NULL THEN NULL WHEN hi_tsh = lo_tsh THEN 0.0 ELSE (tsh - lo_tsh) / (hi_tsh - lo_tsh) END AS tsh, CASE WHEN t3 IS NULL THEN NULL WHEN hi_t3 = lo_t3 THEN 0.0 ELSE (t3 - lo_t3) / (hi_t3 - lo_t3) END AS t3, CASE WHEN tt4 IS NULL THEN NULL WHEN hi_tt4 = lo_tt4 THEN 0.0 ELSE (tt4 - lo_tt4) / (hi_tt4 - lo_tt4) END AS tt4, CASE WHEN t4u IS NULL THEN NULL WHEN hi_t4u = lo_t4u THEN 0.0 ELSE (t4u - lo_t4u) / (hi_t4u - lo_t4u) END AS t4u, CASE WHEN fti IS NULL THEN NULL WHEN hi_fti = lo_fti THEN 0.0 ELSE (fti - lo_fti) / (hi_fti - lo_fti) END AS fti, CASE WHEN tbg IS NULL THEN NULL WHEN hi_tbg = lo_tbg THEN 0.0 ELSE (tbg - lo_tbg) / (hi_tbg - lo_tbg) END AS tbg FROM p, mm
