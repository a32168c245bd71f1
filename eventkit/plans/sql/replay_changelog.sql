-- Every changelog record once, with its payload decoded.
SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", decode(value) AS payload
FROM update_records
