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
ex AS (SELECT lo, hi FROM seg WHERE depth = 1),
own AS (SELECT v.range_id, SUM(ex.hi - ex.lo + 1) AS kept FROM ex JOIN v ON v.lo <= ex.lo AND v.hi >= ex.hi GROUP BY v.range_id)
SELECT v.range_id, v.list_id, CASE WHEN v.lo BETWEEN 0 AND 4294967295 THEN CAST(v.lo // 16777216 AS VARCHAR) || '.' || CAST((v.lo // 65536) % 256 AS VARCHAR) || '.' || CAST((v.lo // 256) % 256 AS VARCHAR) || '.' || CAST(v.lo % 256 AS VARCHAR) END AS start, CASE WHEN v.hi BETWEEN 0 AND 4294967295 THEN CAST(v.hi // 16777216 AS VARCHAR) || '.' || CAST((v.hi // 65536) % 256 AS VARCHAR) || '.' || CAST((v.hi // 256) % 256 AS VARCHAR) || '.' || CAST(v.hi % 256 AS VARCHAR) END AS "end"
FROM v LEFT JOIN own ON v.range_id = own.range_id WHERE own.kept IS NULL
