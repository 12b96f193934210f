WITH c AS (SELECT matrix_id, row_idx, col_idx, sum(value) AS value FROM (SELECT DISTINCT * FROM matrix_cells) GROUP BY ALL),
a AS (SELECT * FROM c WHERE value <> 0),
mul2 AS (SELECT x.matrix_id, x.row_idx, y.col_idx, sum(x.value * y.value) AS value FROM a x JOIN a y
         ON x.matrix_id = y.matrix_id AND x.col_idx = y.row_idx GROUP BY ALL HAVING sum(x.value * y.value) <> 0),
mul3 AS (SELECT x.matrix_id, x.row_idx, y.col_idx, sum(x.value * y.value) AS value FROM mul2 x JOIN a y
         ON x.matrix_id = y.matrix_id AND x.col_idx = y.row_idx GROUP BY ALL HAVING sum(x.value * y.value) <> 0),
mul4 AS (SELECT x.matrix_id, x.row_idx, y.col_idx, sum(x.value * y.value) AS value FROM mul3 x JOIN a y
         ON x.matrix_id = y.matrix_id AND x.col_idx = y.row_idx GROUP BY ALL HAVING sum(x.value * y.value) <> 0),
mul5 AS (SELECT x.matrix_id, x.row_idx, y.col_idx, sum(x.value * y.value) AS value FROM mul4 x JOIN a y
         ON x.matrix_id = y.matrix_id AND x.col_idx = y.row_idx GROUP BY ALL HAVING sum(x.value * y.value) <> 0),
mul6 AS (SELECT x.matrix_id, x.row_idx, y.col_idx, sum(x.value * y.value) AS value FROM mul5 x JOIN a y
         ON x.matrix_id = y.matrix_id AND x.col_idx = y.row_idx GROUP BY ALL HAVING sum(x.value * y.value) <> 0)
SELECT matrix_id, 1::INT AS exponent, row_idx, col_idx, value::BIGINT AS value FROM a
UNION ALL SELECT matrix_id, 2, row_idx, col_idx, value::BIGINT FROM mul2
UNION ALL SELECT matrix_id, 3, row_idx, col_idx, value::BIGINT FROM mul3
UNION ALL SELECT matrix_id, 4, row_idx, col_idx, value::BIGINT FROM mul4
UNION ALL SELECT matrix_id, 5, row_idx, col_idx, value::BIGINT FROM mul5
UNION ALL SELECT matrix_id, 6, row_idx, col_idx, value::BIGINT FROM mul6
