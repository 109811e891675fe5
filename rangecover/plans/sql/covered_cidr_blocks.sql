WITH src AS (
  SELECT range_id, list_id, regexp_replace(start_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s, regexp_replace(end_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS e FROM ip_ranges),
num AS (SELECT range_id, list_id, CASE WHEN regexp_full_match(s, '0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN TRY_CAST(split_part(s, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(s, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(s, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(s, '.', 4) AS BIGINT) END AS lo, CASE WHEN regexp_full_match(e, '0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN TRY_CAST(split_part(e, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(e, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(e, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(e, '.', 4) AS BIGINT) END AS hi FROM src),
v AS (SELECT range_id, list_id, lo, hi FROM num WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= hi),
srt AS (SELECT range_id, lo, hi, MAX(hi) OVER (ORDER BY lo, hi, range_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM v),
grp AS (SELECT range_id, lo, hi, SUM(CASE WHEN reach IS NULL OR lo > reach + 1 THEN 1 ELSE 0 END) OVER (ORDER BY lo, hi, range_id ROWS UNBOUNDED PRECEDING) AS g FROM srt),
ex AS (SELECT MIN(lo) AS lo, MAX(hi) AS hi FROM grp GROUP BY g),
cand AS (SELECT ex.lo AS run_lo, ex.hi AS run_hi, k, x FROM ex, range(0, 33) AS r(k),
         unnest([((ex.lo + (1::BIGINT << k) - 1) // (1::BIGINT << k)) * (1::BIGINT << k),
                 ((ex.hi + 1) // (1::BIGINT << k)) * (1::BIGINT << k) - (1::BIGINT << k)]) AS c(x)),
ok AS (SELECT DISTINCT run_lo, k, x FROM cand
       WHERE x >= run_lo AND x + (1::BIGINT << k) - 1 <= run_hi
         AND (k = 32 OR (x // (1::BIGINT << (k + 1))) * (1::BIGINT << (k + 1)) < run_lo
              OR (x // (1::BIGINT << (k + 1))) * (1::BIGINT << (k + 1)) + (1::BIGINT << (k + 1)) - 1 > run_hi))
SELECT x AS lo, x + (1::BIGINT << k) - 1 AS hi, run_lo, CASE WHEN x BETWEEN 0 AND 4294967295 THEN CAST(x // 16777216 AS VARCHAR) || '.' || CAST((x // 65536) % 256 AS VARCHAR) || '.' || CAST((x // 256) % 256 AS VARCHAR) || '.' || CAST(x % 256 AS VARCHAR) END || '/' || CAST(32 - k AS VARCHAR) AS cidr FROM ok
