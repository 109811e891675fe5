WITH c AS (SELECT DISTINCT ON (change_id) * FROM range_changes),
d AS (SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, epoch_us(received_at) - epoch_us(changed_at) AS delay FROM c)
SELECT day, CAST(COUNT(*) AS BIGINT) AS changes, CAST(SUM(CASE WHEN delay > 3600000000 THEN 1 ELSE 0 END) AS BIGINT) AS late,
       CAST(floor(MAX(delay) / 1000000) AS BIGINT) AS max_delay_s FROM d GROUP BY day
