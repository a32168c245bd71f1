-- One row per message record.
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp", value
FROM message_records
