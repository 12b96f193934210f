WITH p AS (SELECT * REPLACE (CASE WHEN age::VARCHAR ILIKE '%nan' THEN NULL ELSE age END AS age, CASE WHEN tsh::VARCHAR ILIKE '%nan' THEN NULL ELSE tsh END AS tsh, CASE WHEN t3::VARCHAR ILIKE '%nan' THEN NULL ELSE t3 END AS t3, CASE WHEN tt4::VARCHAR ILIKE '%nan' THEN NULL ELSE tt4 END AS tt4, CASE WHEN t4u::VARCHAR ILIKE '%nan' THEN NULL ELSE t4u END AS t4u, CASE WHEN fti::VARCHAR ILIKE '%nan' THEN NULL ELSE fti END AS fti, CASE WHEN tbg::VARCHAR ILIKE '%nan' THEN NULL ELSE tbg END AS tbg) FROM patients)
SELECT referral_source, 'age' AS column_name, count(age)::BIGINT AS n_values, quantile_cont(age::DOUBLE, 0.25) AS q1, quantile_cont(age::DOUBLE, 0.5) AS median, quantile_cont(age::DOUBLE, 0.75) AS q3, quantile_cont(age::DOUBLE, 0.75) - quantile_cont(age::DOUBLE, 0.25) AS iqr FROM p GROUP BY referral_source
UNION ALL SELECT referral_source, 'tsh' AS column_name, count(tsh)::BIGINT AS n_values, quantile_cont(tsh::DOUBLE, 0.25) AS q1, quantile_cont(tsh::DOUBLE, 0.5) AS median, quantile_cont(tsh::DOUBLE, 0.75) AS q3, quantile_cont(tsh::DOUBLE, 0.75) - quantile_cont(tsh::DOUBLE, 0.25) AS iqr FROM p GROUP BY referral_source
UNION ALL SELECT referral_source, 't3' AS column_name, count(t3)::BIGINT AS n_values, quantile_cont(t3::DOUBLE, 0.25) AS q1, quantile_cont(t3::DOUBLE, 0.5) AS median, quantile_cont(t3::DOUBLE, 0.75) AS q3, quantile_cont(t3::DOUBLE, 0.75) - quantile_cont(t3::DOUBLE, 0.25) AS iqr FROM p GROUP BY referral_source
UNION ALL SELECT referral_source, 'tt4' AS column_name, count(tt4)::BIGINT AS n_values, quantile_cont(tt4::DOUBLE, 0.25) AS q1, quantile_cont(tt4::DOUBLE, 0.5) AS median, quantile_cont(tt4::DOUBLE, 0.75) AS q3, quantile_cont(tt4::DOUBLE, 0.75) - quantile_cont(tt4::DOUBLE, 0.25) AS iqr FROM p GROUP BY referral_source
UNION ALL SELECT referral_source, 't4u' AS column_name, count(t4u)::BIGINT AS n_values, quantile_cont(t4u::DOUBLE, 0.25) AS q1, quantile_cont(t4u::DOUBLE, 0.5) AS median, quantile_cont(t4u::DOUBLE, 0.75) AS q3, quantile_cont(t4u::DOUBLE, 0.75) - quantile_cont(t4u::DOUBLE, 0.25) AS iqr FROM p GROUP BY referral_source
UNION ALL SELECT referral_source, 'fti' AS column_name, count(fti)::BIGINT AS n_values, quantile_cont(fti::DOUBLE, 0.25) AS q1, quantile_cont(fti::DOUBLE, 0.5) AS median, quantile_cont(fti::DOUBLE, 0.75) AS q3, quantile_cont(fti::DOUBLE, 0.75) - quantile_cont(fti::DOUBLE, 0.25) AS iqr FROM p GROUP BY referral_source
UNION ALL SELECT referral_source, 'tbg' AS column_name, count(tbg)::BIGINT AS n_values, quantile_cont(tbg::DOUBLE, 0.25) AS q1, quantile_cont(tbg::DOUBLE, 0.5) AS median, quantile_cont(tbg::DOUBLE, 0.75) AS q3, quantile_cont(tbg::DOUBLE, 0.75) - quantile_cont(tbg::DOUBLE, 0.25) AS iqr FROM p GROUP BY referral_source
