WITH long AS (
  UNPIVOT patients ON on_thyroxine, query_on_thyroxine, on_antithyroid_medication, sick, pregnant, thyroid_surgery,
    i131_treatment, query_hypothyroid, query_hyperthyroid, lithium, goitre, tumor, hypopituitary, psych
  INTO NAME flag VALUE v
), totals AS (
  SELECT flag, count_if(v = 1)::BIGINT AS n_with, count_if(v = 0)::BIGINT AS n_without FROM long GROUP BY flag
), both_counts AS (
  SELECT flag, diagnosis, count_if(v = 1) AS b1, count_if(v = 0) AS b0 FROM long GROUP BY flag, diagnosis
), shares AS (
  SELECT t.flag, d.diagnosis, n_with, n_without, coalesce(b1, 0)::DOUBLE / nullif(n_with, 0) AS p_with,
    coalesce(b0, 0)::DOUBLE / nullif(n_without, 0) AS p_without
  FROM totals t CROSS JOIN (SELECT DISTINCT diagnosis FROM patients) d LEFT JOIN both_counts b ON b.flag = t.flag AND b.diagnosis = d.diagnosis
)
SELECT *, p_with / nullif(p_without, 0) AS ratio FROM shares
