WITH l AS (SELECT memo_id, unnest(regexp_extract_all(body, '\p{L}')) AS letter FROM memos),
c AS (SELECT letter, count(*) AS n, count(DISTINCT memo_id) AS n_memos FROM l GROUP BY letter)
SELECT letter, n::BIGINT AS n, n_memos::BIGINT AS n_memos, n / sum(n) OVER () AS share FROM c
