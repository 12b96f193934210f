WITH m AS (SELECT DISTINCT * FROM memos),
l AS (SELECT customer_code, written_at, memo_id, unnest(regexp_extract_all(body, '\p{L}')) AS ch,
             generate_subscripts(regexp_extract_all(body, '\p{L}'), 1) AS pos FROM m WHERE body IS NOT NULL),
c AS (SELECT customer_code, ch, count(*) AS n, max((written_at, memo_id, pos)) AS last FROM l GROUP BY ALL),
best AS (SELECT customer_code, arg_min(ch, (-n, last)) AS letter, max(n) AS n FROM c GROUP BY customer_code),
nm AS (SELECT customer_code, count(*) AS n_memos FROM m GROUP BY customer_code)
SELECT nm.customer_code, nm.n_memos::BIGINT AS n_memos, b.letter, coalesce(b.n, 0)::BIGINT AS n
FROM nm LEFT JOIN best b ON nm.customer_code IS NOT DISTINCT FROM b.customer_code
