WITH v AS (SELECT range_id, lo,
       CASE WHEN lo IS NOT NULL THEN LEAST(4294967295, lo + CASE WHEN range_id % 1000 = 999 THEN 3000000
                                   WHEN range_id % 5 = 0 THEN 0
                                   ELSE (c + range_id * 13) % 24 END) END AS hi
FROM (SELECT o_orderkey AS range_id, o_custkey AS c,
             ((o_orderkey - o_orderkey % 8) * 331804471) % 4294966272
               + (o_custkey * 31 + o_orderkey * 7) % 96 AS lo
      FROM orders) seeded)
SELECT range_id, CASE WHEN lo BETWEEN 0 AND 4294967295 THEN CAST(lo // 16777216 AS VARCHAR) || '.' || CAST((lo // 65536) % 256 AS VARCHAR) || '.' || CAST((lo // 256) % 256 AS VARCHAR) || '.' || CAST(lo % 256 AS VARCHAR) END AS start, CASE WHEN hi BETWEEN 0 AND 4294967295 THEN CAST(hi // 16777216 AS VARCHAR) || '.' || CAST((hi // 65536) % 256 AS VARCHAR) || '.' || CAST((hi // 256) % 256 AS VARCHAR) || '.' || CAST(hi % 256 AS VARCHAR) END AS "end" FROM v
