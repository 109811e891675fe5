WITH c AS (SELECT DISTINCT ON (change_id) * FROM range_changes),
lastrow AS (SELECT range_id, arg_max({'op': op, 'list_id': list_id, 'start_ip': start_ip, 'end_ip': end_ip},
                (changed_at, change_id)) AS r FROM c  GROUP BY range_id),
last AS (SELECT range_id, r.op AS op, r.list_id AS list_id, r.start_ip AS start_ip, r.end_ip AS end_ip FROM lastrow),
st AS (SELECT COALESCE(l.range_id, b.range_id) AS range_id,
         CASE WHEN l.range_id IS NULL THEN b.list_id ELSE l.list_id END AS list_id,
         CASE WHEN l.range_id IS NULL THEN b.start_ip ELSE l.start_ip END AS start_ip,
         CASE WHEN l.range_id IS NULL THEN b.end_ip ELSE l.end_ip END AS end_ip
       FROM ip_ranges b FULL OUTER JOIN last l ON b.range_id = l.range_id
       WHERE l.range_id IS NULL OR l.op <> 'delete'),
src AS (
  SELECT range_id, list_id, regexp_replace(start_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s, regexp_replace(end_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS e FROM ip_ranges),
num AS (SELECT range_id, list_id, CASE WHEN regexp_full_match(s, '0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN TRY_CAST(split_part(s, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(s, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(s, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(s, '.', 4) AS BIGINT) END AS lo, CASE WHEN regexp_full_match(e, '0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN TRY_CAST(split_part(e, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(e, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(e, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(e, '.', 4) AS BIGINT) END AS hi FROM src),
v AS (SELECT range_id, list_id, lo, hi FROM num WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi),
n2 AS (SELECT CASE WHEN regexp_full_match(regexp_replace(start_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN TRY_CAST(split_part(regexp_replace(start_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(regexp_replace(start_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(regexp_replace(start_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(regexp_replace(start_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '.', 4) AS BIGINT) END AS lo, CASE WHEN regexp_full_match(regexp_replace(end_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN TRY_CAST(split_part(regexp_replace(end_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(regexp_replace(end_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(regexp_replace(end_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(regexp_replace(end_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '.', 4) AS BIGINT) END AS hi FROM st),
va AS (SELECT lo, hi FROM n2 WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi),
ev2 AS (SELECT lo AS pos, 1 AS db, 0 AS da FROM v UNION ALL SELECT hi + 1, -1, 0 FROM v
        UNION ALL SELECT lo, 0, 1 FROM va UNION ALL SELECT hi + 1, 0, -1 FROM va),
p2 AS (SELECT pos, SUM(db) AS db, SUM(da) AS da FROM ev2 GROUP BY pos),
s2 AS (SELECT pos AS lo, LEAD(pos) OVER (ORDER BY pos) - 1 AS hi, SUM(db) OVER (ORDER BY pos) AS depth_b, SUM(da) OVER (ORDER BY pos) AS depth_a FROM p2),
m AS (SELECT lo, hi, CASE WHEN depth_a = 1 AND depth_b <> 1 THEN 'gained' WHEN depth_b = 1 AND depth_a <> 1 THEN 'lost' END AS change FROM s2 WHERE hi IS NOT NULL),
mm AS (SELECT lo, hi, change, CASE WHEN LAG(hi) OVER (ORDER BY lo) = lo - 1 AND LAG(change) OVER (ORDER BY lo) = change THEN 0 ELSE 1 END AS s FROM m WHERE change IS NOT NULL),
gg AS (SELECT lo, hi, change, SUM(s) OVER (ORDER BY lo ROWS UNBOUNDED PRECEDING) AS g FROM mm)
SELECT MIN(lo) AS lo, MAX(hi) AS hi, MIN(change) AS change FROM gg GROUP BY g
