WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients), med AS (SELECT quantile_cont(age::DOUBLE, 0.5) AS m_age, quantile_cont(on_thyroxine::DOUBLE, 0.5) AS m_on_thyroxine, quantile_cont(query_on_thyroxine::DOUBLE, 0.5) AS m_query_on_thyroxine, quantile_cont(on_antithyroid_medication::DOUBLE, 0.5) AS m_on_antithyroid_medication, quantile_cont(sick::DOUBLE, 0.5) AS m_sick, quantile_cont(pregnant::DOUBLE, 0.5) AS m_pregnant, quantile_cont(thyroid_surgery::DOUBLE, 0.5) AS m_thyroid_surgery, quantile_cont(i131_treatment::DOUBLE, 0.5) AS m_i131_treatment, quantile_cont(query_hypothyroid::DOUBLE, 0.5) AS m_query_hypothyroid, quantile_cont(query_hyperthyroid::DOUBLE, 0.5) AS m_query_hyperthyroid, quantile_cont(lithium::DOUBLE, 0.5) AS m_lithium, quantile_cont(goitre::DOUBLE, 0.5) AS m_goitre, quantile_cont(tumor::DOUBLE, 0.5) AS m_tumor, quantile_cont(hypopituitary::DOUBLE, 0.5) AS m_hypopituitary, quantile_cont(psych::DOUBLE, 0.5) AS m_psych, quantile_cont(tsh::DOUBLE, 0.5) AS m_tsh, quantile_cont(t3::DOUBLE, 0.5) AS m_t3, quantile_cont(tt4::DOUBLE, 0.5) AS m_tt4, quantile_cont(t4u::DOUBLE, 0.5) AS m_t4u, quantile_cont(fti::DOUBLE, 0.5) AS m_fti, quantile_cont(tbg::DOUBLE, 0.5) AS m_tbg FROM p), i AS (SELECT record_id, coalesce(age::DOUBLE, m_age) AS age, coalesce(on_thyroxine::DOUBLE, m_on_thyroxine) AS on_thyroxine, coalesce(query_on_thyroxine::DOUBLE, m_query_on_thyroxine) AS query_on_thyroxine, coalesce(on_antithyroid_medication::DOUBLE, m_on_antithyroid_medication) AS on_antithyroid_medication, coalesce(sick::DOUBLE, m_sick) AS sick, coalesce(pregnant::DOUBLE, m_pregnant) AS pregnant, coalesce(thyroid_surgery::DOUBLE, m_thyroid_surgery) AS thyroid_surgery, coalesce(i131_treatment::DOUBLE, m_i131_treatment) AS i131_treatment, coalesce(query_hypothyroid::DOUBLE, m_query_hypothyroid) AS query_hypothyroid, coalesce(query_hyperthyroid::DOUBLE, m_query_hyperthyroid) AS query_hyperthyroid, coalesce(lithium::DOUBLE, m_lithium) AS lithium, coalesce(goitre::DOUBLE, m_goitre) AS goitre, coalesce(tumor::DOUBLE, m_tumor) AS tumor, coalesce(hypopituitary::DOUBLE, m_hypopituitary) AS hypopituitary, coalesce(psych::DOUBLE, m_psych) AS psych, coalesce(tsh::DOUBLE, m_tsh) AS tsh, coalesce(t3::DOUBLE, m_t3) AS t3, coalesce(tt4::DOUBLE, m_tt4) AS tt4, coalesce(t4u::DOUBLE, m_t4u) AS t4u, coalesce(fti::DOUBLE, m_fti) AS fti, coalesce(tbg::DOUBLE, m_tbg) AS tbg FROM p, med), f AS (SELECT *, (row_number() OVER (ORDER BY record_id) - 1)::INT AS pos FROM i ORDER BY record_id LIMIT 20)
SELECT a.pos AS i, b.pos AS j, a.record_id AS record_i, b.record_id AS record_j, CASE WHEN sqrt(a.age * a.age + a.on_thyroxine * a.on_thyroxine + a.query_on_thyroxine * a.query_on_thyroxine + a.on_antithyroid_medication * a.on_antithyroid_medication + a.sick * a.sick + a.pregnant * a.pregnant + a.thyroid_surgery * a.thyroid_surgery + a.i131_treatment * a.i131_treatment + a.query_hypothyroid * a.query_hypothyroid + a.query_hyperthyroid * a.query_hyperthyroid + a.lithium * a.lithium + a.goitre * a.goitre + a.tumor * a.tumor + a.hypopituitary * a.hypopituitary + a.psych * a.psych + a.tsh * a.tsh + a.t3 * a.t3 + a.tt4 * a.tt4 + a.t4u * a.t4u + a.fti * a.fti + a.tbg * a.tbg) * sqrt(b.age * b.age + b.on_thyroxine * b.on_thyroxine + b.query_on_thyroxine * b.query_on_thyroxine + b.on_antithyroid_medication * b.on_antithyroid_medication + b.sick * b.sick + b.pregnant * b.pregnant + b.thyroid_surgery * b.thyroid_surgery + b.i131_treatment * b.i131_treatment + b.query_hypothyroid * b.query_hypothyroid + b.query_hyperthyroid * b.query_hyperthyroid + b.lithium * b.lithium + b.goitre * b.goitre + b.tumor * b.tumor + b.hypopituitary * b.hypopituitary + b.psych * b.psych + b.tsh * b.tsh + b.t3 * b.t3 + b.tt4 * b.tt4 + b.t4u * b.t4u + b.fti * b.fti + b.tbg * b.tbg) <> 0 THEN (a.age * b.age + a.on_thyroxine * b.on_thyroxine + a.query_on_thyroxine * b.query_on_thyroxine + a.on_antithyroid_medication * b.on_antithyroid_medication + a.sick * b.sick + a.pregnant * b.pregnant + a.thyroid_surgery * b.thyroid_surgery + a.i131_treatment * b.i131_treatment + a.query_hypothyroid * b.query_hypothyroid + a.query_hyperthyroid * b.query_hyperthyroid + a.lithium * b.lithium + a.goitre * b.goitre + a.tumor * b.tumor + a.hypopituitary * b.hypopituitary + a.psych * b.psych + a.tsh * b.tsh + a.t3 * b.t3 + a.tt4 * b.tt4 + a.t4u * b.t4u + a.fti * b.fti + a.tbg * b.tbg) / (sqrt(a.age * a.age + a.on_thyroxine * a.on_thyroxine + a.query_on_thyroxine * a.query_on_thyroxine + a.on_antithyroid_medication * a.on_antithyroid_medication + a.sick * a.sick + a.pregnant * a.pregnant + a.thyroid_surgery * a.thyroid_surgery + a.i131_treatment * a.i131_treatment + a.query_hypothyroid * a.query_hypothyroid + a.query_hyperthyroid * a.query_hyperthyroid + a.lithium * a.lithium + a.goitre * a.goitre + a.tumor * a.tumor + a.hypopituitary * a.hypopituitary + a.psych * a.psych + a.tsh * a.tsh + a.t3 * a.t3 + a.tt4 * a.tt4 + a.t4u * a.t4u + a.fti * a.fti + a.tbg * a.tbg) * sqrt(b.age * b.age + b.on_thyroxine * b.on_thyroxine + b.query_on_thyroxine * b.query_on_thyroxine + b.on_antithyroid_medication * b.on_antithyroid_medication + b.sick * b.sick + b.pregnant * b.pregnant + b.thyroid_surgery * b.thyroid_surgery + b.i131_treatment * b.i131_treatment + b.query_hypothyroid * b.query_hypothyroid + b.query_hyperthyroid * b.query_hyperthyroid + b.lithium * b.lithium + b.goitre * b.goitre + b.tumor * b.tumor + b.hypopituitary * b.hypopituitary + b.psych * b.psych + b.tsh * b.tsh + b.t3 * b.t3 + b.tt4 * b.tt4 + b.t4u * b.t4u + b.fti * b.fti + b.tbg * b.tbg)) END AS cosine FROM f a, f b
