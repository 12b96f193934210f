WITH v AS (SELECT candies AS x, count(*) AS c FROM bills WHERE candies IS NOT NULL GROUP BY 1)
SELECT (SELECT coalesce(sum(c), 0) FROM v)::BIGINT AS n_values,
       (coalesce((SELECT sum(a.c * b.c) FROM v a JOIN v b ON a.x + b.x = 10 AND a.x < b.x), 0)
        + coalesce((SELECT sum(c * (c - 1) // 2) FROM v WHERE x * 2 = 10), 0))::BIGINT AS pairs
