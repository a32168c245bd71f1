-- Each key's last valid changelog record, original columns.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") topic, partition, "offset", "timestamp", value
  FROM update_records),
q AS (SELECT *, string_split(regexp_replace(decode(value), ':+$', ''), ':') AS parts FROM r),
k AS (
  SELECT *, row_number() OVER (PARTITION BY parts[1] ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
  FROM q WHERE len(parts) >= 2)
SELECT topic, partition, "offset", "timestamp", value FROM k WHERE rn = 1
