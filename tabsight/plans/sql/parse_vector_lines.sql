WITH l AS (SELECT DISTINCT ON (line_id) * FROM vector_lines ORDER BY line_id),
t AS (SELECT line_id, pair_id, side, typed,
        CASE WHEN typed IS NULL THEN NULL ELSE regexp_extract_all(typed, '[^\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') END AS toks FROM l),
v AS (SELECT line_id, pair_id, side, len(toks)::INT AS n_tokens,
        CASE WHEN typed IS NULL THEN NULL
             WHEN len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  OR isinf(TRY_CAST(x AS DOUBLE)))) > 0 THEN NULL
             ELSE list_transform(toks, lambda x: x::DOUBLE) END AS vec FROM t)
SELECT line_id, pair_id, side, vec, n_tokens, vec IS NOT NULL AS parsed FROM v
