-- Last write wins per key.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", decode(value) AS payload
  FROM update_records),
q AS (SELECT *, string_split(regexp_replace(payload, ':+$', ''), ':') AS parts FROM r),
v AS (SELECT parts[1] AS key, parts[2] AS value, "timestamp", partition, "offset" FROM q WHERE len(parts) >= 2),
k AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
  FROM v)
SELECT key, value, "timestamp" AS updated_at FROM k WHERE rn = 1
