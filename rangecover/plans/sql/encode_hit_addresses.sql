WITH h AS (SELECT DISTINCT ON (hit_id) hit_id, seen_at, address, sensor, bytes FROM address_hits),
hn AS (SELECT hit_id, seen_at, address, sensor, bytes, CASE WHEN regexp_full_match(regexp_replace(address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN TRY_CAST(split_part(regexp_replace(address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(regexp_replace(address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(regexp_replace(address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(regexp_replace(address, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '.', 4) AS BIGINT) END AS addr FROM h)
SELECT hit_id, addr, addr IS NOT NULL AS valid FROM hn
