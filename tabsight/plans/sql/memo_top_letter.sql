WITH l AS (SELECT memo_id, unnest(regexp_extract_all(body, '\p{L}')) AS ch, generate_subscripts(regexp_extract_all(body, '\p{L}'), 1) AS pos FROM memos),
c AS (SELECT memo_id, ch, count(*) AS n, max(pos) AS last FROM l GROUP BY ALL),
best AS (SELECT memo_id, arg_min(ch, (-n, last)) AS letter, max(n) AS n FROM c GROUP BY memo_id)
SELECT m.memo_id, b.letter, coalesce(b.n, 0)::BIGINT AS n FROM memos m LEFT JOIN best b USING (memo_id)
