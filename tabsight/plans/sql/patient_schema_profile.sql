SELECT position::INT AS position, column_name, kind, CASE WHEN kind = 'categorical' THEN 'one-hot' END AS encoding FROM (VALUES ('record_id', 0, 'numeric', 'bigint'), ('age', 1, 'numeric', 'double'), ('sex', 2, 'categorical', 'string'), ('on_thyroxine', 3, 'numeric', 'int'), ('query_on_thyroxine', 4, 'numeric', 'int'), ('on_antithyroid_medication', 5, 'numeric', 'int'), ('sick', 6, 'numeric', 'int'), ('pregnant', 7, 'numeric', 'int'), ('thyroid_surgery', 8, 'numeric', 'int'), ('i131_treatment', 9, 'numeric', 'int'), ('query_hypothyroid', 10, 'numeric', 'int'), ('query_hyperthyroid', 11, 'numeric', 'int'), ('lithium', 12, 'numeric', 'int'), ('goitre', 13, 'numeric', 'int'), ('tumor', 14, 'numeric', 'int'), ('hypopituitary', 15, 'numeric', 'int'), ('psych', 16, 'numeric', 'int'), ('tsh_measured', 17, 'categorical', 'string'), ('tsh', 18, 'numeric', 'double'), ('t3_measured', 19, 'categorical', 'string'), ('t3', 20, 'numeric', 'double'), ('tt4_measured', 21, 'categorical', 'string'), ('tt4', 22, 'numeric', 'double'), ('t4u_measured', 23, 'categorical', 'string'), ('t4u', 24, 'numeric', 'double'), ('fti_measured', 25, 'categorical', 'string'), ('fti', 26, 'numeric', 'double'), ('tbg_measured', 27, 'categorical', 'string'), ('tbg', 28, 'numeric', 'double'), ('referral_source', 29, 'categorical', 'string'), ('diagnosis', 30, 'categorical', 'string')) AS k(column_name, position, kind, spark_type)
