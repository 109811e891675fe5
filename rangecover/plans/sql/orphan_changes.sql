WITH c AS (SELECT DISTINCT ON (change_id) * FROM range_changes),
p AS (SELECT change_id, range_id, op, LAG(op) OVER (PARTITION BY range_id ORDER BY changed_at, change_id) AS prev_op FROM c),
s AS (SELECT p.*, CASE WHEN prev_op IS NULL THEN EXISTS (SELECT 1 FROM ip_ranges b WHERE b.range_id = p.range_id)
                       ELSE prev_op <> 'delete' END AS present FROM p)
SELECT change_id, range_id, op, CASE WHEN op IN ('update', 'delete') AND NOT present THEN 'missing' ELSE 'exists' END AS problem
FROM s WHERE (op IN ('update', 'delete') AND NOT present) OR (op = 'insert' AND present)
