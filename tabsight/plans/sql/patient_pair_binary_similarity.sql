WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients), o AS (SELECT *, lead(record_id) OVER (ORDER BY record_id) AS nxt FROM p),
c AS (SELECT a.record_id AS record_a, b.record_id AS record_b, (CASE WHEN (SELECT coalesce(bool_and(coalesce(record_id::DOUBLE IN (0, 1), false)), true) FROM p) AND a.record_id = 1 AND b.record_id = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(age::DOUBLE IN (0, 1), false)), true) FROM p) AND a.age = 1 AND b.age = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(on_thyroxine::DOUBLE IN (0, 1), false)), true) FROM p) AND a.on_thyroxine = 1 AND b.on_thyroxine = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(query_on_thyroxine::DOUBLE IN (0, 1), false)), true) FROM p) AND a.query_on_thyroxine = 1 AND b.query_on_thyroxine = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(on_antithyroid_medication::DOUBLE IN (0, 1), false)), true) FROM p) AND a.on_antithyroid_medication = 1 AND b.on_antithyroid_medication = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(sick::DOUBLE IN (0, 1), false)), true) FROM p) AND a.sick = 1 AND b.sick = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(pregnant::DOUBLE IN (0, 1), false)), true) FROM p) AND a.pregnant = 1 AND b.pregnant = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(thyroid_surgery::DOUBLE IN (0, 1), false)), true) FROM p) AND a.thyroid_surgery = 1 AND b.thyroid_surgery = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(i131_treatment::DOUBLE IN (0, 1), false)), true) FROM p) AND a.i131_treatment = 1 AND b.i131_treatment = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(query_hypothyroid::DOUBLE IN (0, 1), false)), true) FROM p) AND a.query_hypothyroid = 1 AND b.query_hypothyroid = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(query_hyperthyroid::DOUBLE IN (0, 1), false)), true) FROM p) AND a.query_hyperthyroid = 1 AND b.query_hyperthyroid = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(lithium::DOUBLE IN (0, 1), false)), true) FROM p) AND a.lithium = 1 AND b.lithium = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(goitre::DOUBLE IN (0, 1), false)), true) FROM p) AND a.goitre = 1 AND b.goitre = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tumor::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tumor = 1 AND b.tumor = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(hypopituitary::DOUBLE IN (0, 1), false)), true) FROM p) AND a.hypopituitary = 1 AND b.hypopituitary = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(psych::DOUBLE IN (0, 1), false)), true) FROM p) AND a.psych = 1 AND b.psych = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tsh::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tsh = 1 AND b.tsh = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(t3::DOUBLE IN (0, 1), false)), true) FROM p) AND a.t3 = 1 AND b.t3 = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tt4::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tt4 = 1 AND b.tt4 = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(t4u::DOUBLE IN (0, 1), false)), true) FROM p) AND a.t4u = 1 AND b.t4u = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(fti::DOUBLE IN (0, 1), false)), true) FROM p) AND a.fti = 1 AND b.fti = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tbg::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tbg = 1 AND b.tbg = 1 THEN 1 ELSE 0 END)::BIGINT AS f11, (CASE WHEN (SELECT coalesce(bool_and(coalesce(record_id::DOUBLE IN (0, 1), false)), true) FROM p) AND a.record_id = 0 AND b.record_id = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(age::DOUBLE IN (0, 1), false)), true) FROM p) AND a.age = 0 AND b.age = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(on_thyroxine::DOUBLE IN (0, 1), false)), true) FROM p) AND a.on_thyroxine = 0 AND b.on_thyroxine = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(query_on_thyroxine::DOUBLE IN (0, 1), false)), true) FROM p) AND a.query_on_thyroxine = 0 AND b.query_on_thyroxine = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(on_antithyroid_medication::DOUBLE IN (0, 1), false)), true) FROM p) AND a.on_antithyroid_medication = 0 AND b.on_antithyroid_medication = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(sick::DOUBLE IN (0, 1), false)), true) FROM p) AND a.sick = 0 AND b.sick = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(pregnant::DOUBLE IN (0, 1), false)), true) FROM p) AND a.pregnant = 0 AND b.pregnant = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(thyroid_surgery::DOUBLE IN (0, 1), false)), true) FROM p) AND a.thyroid_surgery = 0 AND b.thyroid_surgery = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(i131_treatment::DOUBLE IN (0, 1), false)), true) FROM p) AND a.i131_treatment = 0 AND b.i131_treatment = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(query_hypothyroid::DOUBLE IN (0, 1), false)), true) FROM p) AND a.query_hypothyroid = 0 AND b.query_hypothyroid = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(query_hyperthyroid::DOUBLE IN (0, 1), false)), true) FROM p) AND a.query_hyperthyroid = 0 AND b.query_hyperthyroid = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(lithium::DOUBLE IN (0, 1), false)), true) FROM p) AND a.lithium = 0 AND b.lithium = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(goitre::DOUBLE IN (0, 1), false)), true) FROM p) AND a.goitre = 0 AND b.goitre = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tumor::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tumor = 0 AND b.tumor = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(hypopituitary::DOUBLE IN (0, 1), false)), true) FROM p) AND a.hypopituitary = 0 AND b.hypopituitary = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(psych::DOUBLE IN (0, 1), false)), true) FROM p) AND a.psych = 0 AND b.psych = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tsh::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tsh = 0 AND b.tsh = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(t3::DOUBLE IN (0, 1), false)), true) FROM p) AND a.t3 = 0 AND b.t3 = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tt4::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tt4 = 0 AND b.tt4 = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(t4u::DOUBLE IN (0, 1), false)), true) FROM p) AND a.t4u = 0 AND b.t4u = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(fti::DOUBLE IN (0, 1), false)), true) FROM p) AND a.fti = 0 AND b.fti = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tbg::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tbg = 0 AND b.tbg = 0 THEN 1 ELSE 0 END)::BIGINT AS f00, (CASE WHEN (SELECT coalesce(bool_and(coalesce(record_id::DOUBLE IN (0, 1), false)), true) FROM p) AND a.record_id = 1 AND b.record_id = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(age::DOUBLE IN (0, 1), false)), true) FROM p) AND a.age = 1 AND b.age = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(on_thyroxine::DOUBLE IN (0, 1), false)), true) FROM p) AND a.on_thyroxine = 1 AND b.on_thyroxine = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(query_on_thyroxine::DOUBLE IN (0, 1), false)), true) FROM p) AND a.query_on_thyroxine = 1 AND b.query_on_thyroxine = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(on_antithyroid_medication::DOUBLE IN (0, 1), false)), true) FROM p) AND a.on_antithyroid_medication = 1 AND b.on_antithyroid_medication = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(sick::DOUBLE IN (0, 1), false)), true) FROM p) AND a.sick = 1 AND b.sick = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(pregnant::DOUBLE IN (0, 1), false)), true) FROM p) AND a.pregnant = 1 AND b.pregnant = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(thyroid_surgery::DOUBLE IN (0, 1), false)), true) FROM p) AND a.thyroid_surgery = 1 AND b.thyroid_surgery = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(i131_treatment::DOUBLE IN (0, 1), false)), true) FROM p) AND a.i131_treatment = 1 AND b.i131_treatment = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(query_hypothyroid::DOUBLE IN (0, 1), false)), true) FROM p) AND a.query_hypothyroid = 1 AND b.query_hypothyroid = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(query_hyperthyroid::DOUBLE IN (0, 1), false)), true) FROM p) AND a.query_hyperthyroid = 1 AND b.query_hyperthyroid = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(lithium::DOUBLE IN (0, 1), false)), true) FROM p) AND a.lithium = 1 AND b.lithium = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(goitre::DOUBLE IN (0, 1), false)), true) FROM p) AND a.goitre = 1 AND b.goitre = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tumor::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tumor = 1 AND b.tumor = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(hypopituitary::DOUBLE IN (0, 1), false)), true) FROM p) AND a.hypopituitary = 1 AND b.hypopituitary = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(psych::DOUBLE IN (0, 1), false)), true) FROM p) AND a.psych = 1 AND b.psych = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tsh::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tsh = 1 AND b.tsh = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(t3::DOUBLE IN (0, 1), false)), true) FROM p) AND a.t3 = 1 AND b.t3 = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tt4::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tt4 = 1 AND b.tt4 = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(t4u::DOUBLE IN (0, 1), false)), true) FROM p) AND a.t4u = 1 AND b.t4u = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(fti::DOUBLE IN (0, 1), false)), true) FROM p) AND a.fti = 1 AND b.fti = 0 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tbg::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tbg = 1 AND b.tbg = 0 THEN 1 ELSE 0 END)::BIGINT AS f10, (CASE WHEN (SELECT coalesce(bool_and(coalesce(record_id::DOUBLE IN (0, 1), false)), true) FROM p) AND a.record_id = 0 AND b.record_id = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(age::DOUBLE IN (0, 1), false)), true) FROM p) AND a.age = 0 AND b.age = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(on_thyroxine::DOUBLE IN (0, 1), false)), true) FROM p) AND a.on_thyroxine = 0 AND b.on_thyroxine = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(query_on_thyroxine::DOUBLE IN (0, 1), false)), true) FROM p) AND a.query_on_thyroxine = 0 AND b.query_on_thyroxine = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(on_antithyroid_medication::DOUBLE IN (0, 1), false)), true) FROM p) AND a.on_antithyroid_medication = 0 AND b.on_antithyroid_medication = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(sick::DOUBLE IN (0, 1), false)), true) FROM p) AND a.sick = 0 AND b.sick = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(pregnant::DOUBLE IN (0, 1), false)), true) FROM p) AND a.pregnant = 0 AND b.pregnant = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(thyroid_surgery::DOUBLE IN (0, 1), false)), true) FROM p) AND a.thyroid_surgery = 0 AND b.thyroid_surgery = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(i131_treatment::DOUBLE IN (0, 1), false)), true) FROM p) AND a.i131_treatment = 0 AND b.i131_treatment = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(query_hypothyroid::DOUBLE IN (0, 1), false)), true) FROM p) AND a.query_hypothyroid = 0 AND b.query_hypothyroid = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(query_hyperthyroid::DOUBLE IN (0, 1), false)), true) FROM p) AND a.query_hyperthyroid = 0 AND b.query_hyperthyroid = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(lithium::DOUBLE IN (0, 1), false)), true) FROM p) AND a.lithium = 0 AND b.lithium = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(goitre::DOUBLE IN (0, 1), false)), true) FROM p) AND a.goitre = 0 AND b.goitre = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tumor::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tumor = 0 AND b.tumor = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(hypopituitary::DOUBLE IN (0, 1), false)), true) FROM p) AND a.hypopituitary = 0 AND b.hypopituitary = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(psych::DOUBLE IN (0, 1), false)), true) FROM p) AND a.psych = 0 AND b.psych = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tsh::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tsh = 0 AND b.tsh = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(t3::DOUBLE IN (0, 1), false)), true) FROM p) AND a.t3 = 0 AND b.t3 = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tt4::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tt4 = 0 AND b.tt4 = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(t4u::DOUBLE IN (0, 1), false)), true) FROM p) AND a.t4u = 0 AND b.t4u = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(fti::DOUBLE IN (0, 1), false)), true) FROM p) AND a.fti = 0 AND b.fti = 1 THEN 1 ELSE 0 END + CASE WHEN (SELECT coalesce(bool_and(coalesce(tbg::DOUBLE IN (0, 1), false)), true) FROM p) AND a.tbg = 0 AND b.tbg = 1 THEN 1 ELSE 0 END)::BIGINT AS f01 FROM o a JOIN p b ON b.record_id = a.nxt)
SELECT *, CASE WHEN f11 + f10 + f01 > 0 THEN f11::DOUBLE / (f11 + f10 + f01) END AS jaccard, CASE WHEN f11 + f00 + f10 + f01 > 0 THEN (f11 + f00)::DOUBLE / (f11 + f00 + f10 + f01) END AS smc FROM c
