-- Periods begin where a key's value differs from the one before.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", decode(value) AS payload
  FROM update_records),
q AS (SELECT *, string_split(regexp_replace(payload, ':+$', ''), ':') AS parts FROM r),
v AS (SELECT parts[1] AS key, parts[2] AS value, "timestamp", partition, "offset" FROM q WHERE len(parts) >= 2),
m AS (
  SELECT key, value, "timestamp" FROM v
  QUALIFY row_number() OVER (PARTITION BY key, "timestamp" ORDER BY partition DESC, "offset" DESC) = 1),
c AS (
  SELECT * FROM m
  QUALIFY lag(value) OVER (PARTITION BY key ORDER BY "timestamp") IS DISTINCT FROM value)
SELECT key, value, "timestamp" AS valid_from, lead("timestamp") OVER (PARTITION BY key ORDER BY "timestamp") AS valid_to
FROM c
