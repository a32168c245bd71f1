-- Payloads split at ':' after dropping trailing empty pieces.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", decode(value) AS payload
  FROM update_records),
q AS (SELECT *, string_split(regexp_replace(payload, ':+$', ''), ':') AS parts FROM r)
SELECT partition, "offset", "timestamp",
       CASE WHEN len(parts) >= 2 THEN parts[1] END AS key,
       CASE WHEN len(parts) >= 2 THEN parts[2] END AS value,
       coalesce(len(parts) >= 2, false) AS is_valid
FROM q
