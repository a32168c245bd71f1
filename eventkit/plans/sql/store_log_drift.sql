-- Keys where the store and the changelog's table disagree.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", decode(value) AS payload
  FROM update_records),
q AS (SELECT *, string_split(regexp_replace(payload, ':+$', ''), ':') AS parts FROM r),
v AS (SELECT parts[1] AS key, parts[2] AS value, "timestamp", partition, "offset" FROM q WHERE len(parts) >= 2),
l AS (
  SELECT key, value FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
    FROM v) WHERE rn = 1)
SELECT coalesce(s.key, l.key) AS key, s.value AS store_value, l.value AS log_value,
       CASE WHEN l.key IS NULL THEN 'store_only' WHEN s.key IS NULL THEN 'log_only' ELSE 'different' END AS kind
FROM kv_snapshot s FULL OUTER JOIN l ON s.key = l.key
WHERE s.key IS NULL OR l.key IS NULL OR s.value <> l.value
