WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients)
SELECT record_id, coalesce(sex, (SELECT sex FROM p WHERE sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1)) AS sex, coalesce(tsh_measured, (SELECT tsh_measured FROM p WHERE tsh_measured IS NOT NULL GROUP BY tsh_measured ORDER BY count(*) DESC, tsh_measured LIMIT 1)) AS tsh_measured, coalesce(t3_measured, (SELECT t3_measured FROM p WHERE t3_measured IS NOT NULL GROUP BY t3_measured ORDER BY count(*) DESC, t3_measured LIMIT 1)) AS t3_measured, coalesce(tt4_measured, (SELECT tt4_measured FROM p WHERE tt4_measured IS NOT NULL GROUP BY tt4_measured ORDER BY count(*) DESC, tt4_measured LIMIT 1)) AS tt4_measured, coalesce(t4u_measured, (SELECT t4u_measured FROM p WHERE t4u_measured IS NOT NULL GROUP BY t4u_measured ORDER BY count(*) DESC, t4u_measured LIMIT 1)) AS t4u_measured, coalesce(fti_measured, (SELECT fti_measured FROM p WHERE fti_measured IS NOT NULL GROUP BY fti_measured ORDER BY count(*) DESC, fti_measured LIMIT 1)) AS fti_measured, coalesce(tbg_measured, (SELECT tbg_measured FROM p WHERE tbg_measured IS NOT NULL GROUP BY tbg_measured ORDER BY count(*) DESC, tbg_measured LIMIT 1)) AS tbg_measured, coalesce(referral_source, (SELECT referral_source FROM p WHERE referral_source IS NOT NULL GROUP BY referral_source ORDER BY count(*) DESC, referral_source LIMIT 1)) AS referral_source, coalesce(diagnosis, (SELECT diagnosis FROM p WHERE diagnosis IS NOT NULL GROUP BY diagnosis ORDER BY count(*) DESC, diagnosis LIMIT 1)) AS diagnosis FROM p
