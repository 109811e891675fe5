WITH c AS (SELECT DISTINCT ON (change_id) * FROM range_changes)
SELECT range_id, changed_at, CAST(COUNT(*) AS BIGINT) AS changes, MAX(change_id) AS winner
FROM c GROUP BY range_id, changed_at HAVING COUNT(*) >= 2
