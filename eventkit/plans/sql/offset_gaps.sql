-- Offset range, distinct offsets, missing offsets and repeated rows per topic partition.
WITH r AS (SELECT * FROM message_records UNION ALL SELECT * FROM update_records)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS n_records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing,
       count(*) - count(DISTINCT "offset") AS n_repeated_rows
FROM r GROUP BY topic, partition
