WITH src AS (
  SELECT range_id, list_id, regexp_replace(start_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s, regexp_replace(end_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS e FROM ip_ranges),
num AS (SELECT range_id, list_id, CASE WHEN regexp_full_match(s, '0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN TRY_CAST(split_part(s, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(s, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(s, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(s, '.', 4) AS BIGINT) END AS lo, CASE WHEN regexp_full_match(e, '0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN TRY_CAST(split_part(e, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(e, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(e, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(e, '.', 4) AS BIGINT) END AS hi FROM src),
v AS (SELECT range_id, list_id, lo, hi FROM num WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi),
k AS (SELECT v.lo, v.hi, v.list_id, l.priority FROM v JOIN range_lists l ON v.list_id = l.list_id),
b AS (SELECT lo AS pos FROM k UNION SELECT hi + 1 FROM k),
el AS (SELECT pos AS lo, LEAD(pos) OVER (ORDER BY pos) - 1 AS hi FROM b),
win AS (SELECT el.lo, el.hi, arg_min(k.list_id, (k.priority, k.list_id)) AS list_id
        FROM el JOIN k ON k.lo <= el.lo AND k.hi >= el.hi WHERE el.hi IS NOT NULL GROUP BY el.lo, el.hi),
st AS (SELECT lo, hi, list_id, CASE WHEN LAG(hi) OVER (ORDER BY lo) = lo - 1 AND LAG(list_id) OVER (ORDER BY lo) = list_id THEN 0 ELSE 1 END AS s FROM win),
gr AS (SELECT lo, hi, list_id, SUM(s) OVER (ORDER BY lo ROWS UNBOUNDED PRECEDING) AS g FROM st)
SELECT MIN(lo) AS lo, MAX(hi) AS hi, MIN(list_id) AS list_id FROM gr GROUP BY g
