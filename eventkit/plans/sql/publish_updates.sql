-- Store rows as changelog payloads, for rows that read back unchanged.
SELECT key, key || ':' || value AS payload
FROM kv_snapshot
WHERE strpos(key, ':') = 0 AND strpos(value, ':') = 0 AND length(value) > 0
