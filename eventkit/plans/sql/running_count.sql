-- Message records numbered in (timestamp, partition, offset) order.
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp" FROM message_records)
SELECT partition, "offset", row_number() OVER (ORDER BY "timestamp", partition, "offset") AS count
FROM r
