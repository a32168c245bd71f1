-- Changelog records whose payload does not parse.
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", decode(value) AS payload
  FROM update_records)
SELECT partition, "offset", "timestamp", payload,
       CASE WHEN payload IS NULL THEN 'null' ELSE 'unparsable' END AS reason
FROM r
WHERE NOT coalesce(len(string_split(regexp_replace(payload, ':+$', ''), ':')) >= 2, false)
