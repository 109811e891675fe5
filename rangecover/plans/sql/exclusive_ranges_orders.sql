WITH v AS (SELECT range_id, lo,
       LEAST(4294967295, lo + CASE WHEN range_id % 1000 = 999 THEN 3000000
                                   WHEN range_id % 5 = 0 THEN 0
                                   ELSE (c + range_id * 13) % 24 END) AS hi
FROM (SELECT o_orderkey AS range_id, o_custkey AS c,
             ((o_orderkey - o_orderkey % 8) * 331804471) % 4294966272
               + (o_custkey * 31 + o_orderkey * 7) % 96 AS lo
      FROM orders) seeded),
ev AS (SELECT lo AS pos, 1 AS delta FROM v UNION ALL SELECT hi + 1 AS pos, -1 AS delta FROM v),
pts AS (SELECT pos, CAST(SUM(delta) AS BIGINT) AS delta FROM ev GROUP BY pos),
bnd AS (SELECT pos, delta, CAST(SUM(delta) OVER (ORDER BY pos) AS BIGINT) AS depth,
               LEAD(pos) OVER (ORDER BY pos) AS next_pos FROM pts),
seg AS (SELECT pos AS lo, next_pos - 1 AS hi, depth, depth - delta AS prev_depth,
               COALESCE(LEAD(depth) OVER (ORDER BY pos), 0) AS next_depth FROM bnd WHERE next_pos IS NOT NULL)
SELECT lo, hi FROM seg WHERE depth = 1
