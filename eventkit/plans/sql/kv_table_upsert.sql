-- The store after merging each key's latest update since 2026-02-23 00:00 UTC.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", decode(value) AS payload
  FROM update_records),
q AS (SELECT *, string_split(regexp_replace(payload, ':+$', ''), ':') AS parts FROM r),
v AS (
  SELECT parts[1] AS key, parts[2] AS value, "timestamp", partition, "offset" FROM q
  WHERE len(parts) >= 2 AND "timestamp" >= TIMESTAMPTZ '2026-02-23 00:00:00+00'),
k AS (
  SELECT key, value,
         row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
  FROM v)
SELECT coalesce(s.key, k.key) AS key, coalesce(k.value, s.value) AS value
FROM kv_snapshot s FULL OUTER JOIN (SELECT key, value FROM k WHERE rn = 1) k ON s.key = k.key
