WITH src AS (
  SELECT range_id, list_id, regexp_replace(start_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s, regexp_replace(end_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS e FROM ip_ranges),
num AS (SELECT range_id, list_id, CASE WHEN regexp_full_match(s, '0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN TRY_CAST(split_part(s, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(s, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(s, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(s, '.', 4) AS BIGINT) END AS lo, CASE WHEN regexp_full_match(e, '0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN TRY_CAST(split_part(e, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(e, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(e, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(e, '.', 4) AS BIGINT) END AS hi FROM src),
v AS (SELECT range_id, list_id, lo, hi FROM num WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi),
ev AS (SELECT lo AS pos, 1 AS delta FROM v UNION ALL SELECT hi + 1 AS pos, -1 AS delta FROM v),
pts AS (SELECT pos, CAST(SUM(delta) AS BIGINT) AS delta FROM ev GROUP BY pos),
bnd AS (SELECT pos, delta, CAST(SUM(delta) OVER (ORDER BY pos) AS BIGINT) AS depth,
               LEAD(pos) OVER (ORDER BY pos) AS next_pos FROM pts),
seg AS (SELECT pos AS lo, next_pos - 1 AS hi, depth, depth - delta AS prev_depth,
               COALESCE(LEAD(depth) OVER (ORDER BY pos), 0) AS next_depth FROM bnd WHERE next_pos IS NOT NULL),
pl AS (SELECT range_id, list_id, lo, hi FROM v WHERE list_id IS NOT NULL),
po AS (SELECT range_id, list_id, lo, hi, MAX(hi) OVER (PARTITION BY list_id ORDER BY lo, hi, range_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM pl),
pg AS (SELECT range_id, list_id, lo, hi, SUM(CASE WHEN reach IS NULL OR lo > reach + 1 THEN 1 ELSE 0 END) OVER (PARTITION BY list_id ORDER BY lo, hi, range_id ROWS UNBOUNDED PRECEDING) AS g FROM po),
blocks AS (SELECT list_id, MIN(lo) AS lo, MAX(hi) AS hi FROM pg GROUP BY list_id, g),
ex AS (SELECT seg.lo, seg.hi, v.list_id FROM seg JOIN v ON v.lo <= seg.lo AND v.hi >= seg.hi WHERE seg.depth = 1),
cov AS (SELECT list_id, SUM(hi - lo + 1) AS covered FROM blocks GROUP BY list_id),
own AS (SELECT list_id, SUM(hi - lo + 1) AS exclusive FROM ex WHERE list_id IS NOT NULL GROUP BY list_id)
SELECT list_id, CAST(covered AS BIGINT) AS covered, CAST(COALESCE(exclusive, 0) AS BIGINT) AS exclusive,
       COALESCE(exclusive, 0) / covered AS share
FROM cov LEFT JOIN own USING (list_id)
