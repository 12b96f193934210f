WITH c AS (SELECT matrix_id, row_idx, col_idx, sum(value) AS value FROM (SELECT DISTINCT * FROM matrix_cells) GROUP BY ALL),
a AS (SELECT * FROM c WHERE value <> 0),
mul2 AS (SELECT x.matrix_id, x.row_idx, y.col_idx, sum(x.value * y.value) AS value FROM a x JOIN a y
         ON x.matrix_id = y.matrix_id AND x.col_idx = y.row_idx GROUP BY ALL HAVING sum(x.value * y.value) <> 0),
mul3 AS (SELECT x.matrix_id, x.row_idx, y.col_idx, sum(x.value * y.value) AS value FROM mul2 x JOIN a y
         ON x.matrix_id = y.matrix_id AND x.col_idx = y.row_idx GROUP BY ALL HAVING sum(x.value * y.value) <> 0)
SELECT matrix_id, row_idx, col_idx, value::BIGINT AS value FROM mul3
