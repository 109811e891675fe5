WITH src AS (
  SELECT range_id, list_id, regexp_replace(start_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s, regexp_replace(end_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS e FROM ip_ranges),
num AS (SELECT range_id, list_id, CASE WHEN regexp_full_match(s, '0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN TRY_CAST(split_part(s, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(s, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(s, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(s, '.', 4) AS BIGINT) END AS lo, CASE WHEN regexp_full_match(e, '0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN TRY_CAST(split_part(e, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(e, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(e, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(e, '.', 4) AS BIGINT) END AS hi FROM src),
v AS (SELECT range_id, list_id, lo, hi FROM num WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi),
pl AS (SELECT range_id, list_id, lo, hi FROM v WHERE list_id IS NOT NULL),
po AS (SELECT range_id, list_id, lo, hi, MAX(hi) OVER (PARTITION BY list_id ORDER BY lo, hi, range_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM pl),
pg AS (SELECT range_id, list_id, lo, hi, SUM(CASE WHEN reach IS NULL OR lo > reach + 1 THEN 1 ELSE 0 END) OVER (PARTITION BY list_id ORDER BY lo, hi, range_id ROWS UNBOUNDED PRECEDING) AS g FROM po),
blocks AS (SELECT list_id, MIN(lo) AS lo, MAX(hi) AS hi FROM pg GROUP BY list_id, g)
SELECT a.list_id AS list_a, b.list_id AS list_b, la.kind AS kind_a, lb.kind AS kind_b,
       CAST(SUM(LEAST(a.hi, b.hi) - GREATEST(a.lo, b.lo) + 1) AS BIGINT) AS shared
FROM blocks a JOIN blocks b ON a.list_id < b.list_id AND a.lo <= b.hi AND b.lo <= a.hi
LEFT JOIN range_lists la ON a.list_id = la.list_id LEFT JOIN range_lists lb ON b.list_id = lb.list_id
GROUP BY a.list_id, b.list_id, la.kind, lb.kind
