WITH l AS (SELECT DISTINCT ON (line_id) * FROM vector_lines ORDER BY line_id),
t AS (SELECT line_id, pair_id, side, typed,
        CASE WHEN typed IS NULL THEN NULL ELSE regexp_extract_all(typed, '[^\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') END AS toks FROM l),
v AS (SELECT line_id, pair_id, side, len(toks)::INT AS n_tokens,
        CASE WHEN typed IS NULL THEN NULL
             WHEN len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  OR isinf(TRY_CAST(x AS DOUBLE)))) > 0 THEN NULL
             ELSE list_transform(toks, lambda x: x::DOUBLE) END AS vec FROM t),
a AS (SELECT DISTINCT ON (pair_id) pair_id, line_id, vec, n_tokens FROM v WHERE side = 'A' ORDER BY pair_id, line_id),
b AS (SELECT DISTINCT ON (pair_id) pair_id, line_id, vec, n_tokens FROM v WHERE side = 'B' ORDER BY pair_id, line_id),
ids AS (SELECT DISTINCT pair_id FROM v),
pr AS (SELECT ids.pair_id, a.n_tokens AS dim_a, b.n_tokens AS dim_b, a.vec AS va, b.vec AS vb,
  CASE WHEN a.n_tokens IS NULL OR b.n_tokens IS NULL THEN 'missing'
       WHEN a.vec IS NULL OR b.vec IS NULL THEN 'unparsable'
       WHEN a.n_tokens = 0 OR b.n_tokens = 0 THEN 'empty'
       WHEN a.n_tokens <> b.n_tokens THEN 'length' ELSE 'ok' END AS reason
  FROM ids LEFT JOIN a USING (pair_id) LEFT JOIN b USING (pair_id)),
ok AS (SELECT * FROM pr WHERE reason = 'ok')
SELECT pair_id, dim_a, dim_b, reason = 'ok' AS valid, reason FROM pr
