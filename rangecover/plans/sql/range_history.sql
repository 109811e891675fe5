WITH steps AS (
  SELECT range_id, NULL AS moment, -1 AS change_id, 'base' AS op, list_id, start_ip, end_ip FROM ip_ranges
  UNION ALL
  SELECT DISTINCT range_id, changed_at, change_id, op, list_id, start_ip, end_ip FROM range_changes),
periods AS (
  SELECT *, LEAD(moment) OVER (PARTITION BY range_id ORDER BY moment NULLS FIRST, change_id) AS until FROM steps)
SELECT range_id, ROW_NUMBER() OVER (PARTITION BY range_id ORDER BY moment NULLS FIRST) AS version,
       list_id, start_ip, end_ip, moment AS valid_from, until AS valid_to
FROM periods WHERE op <> 'delete' AND moment IS DISTINCT FROM until OR op = 'base'
