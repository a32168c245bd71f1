-- Rows without a type or without a time, with the reason.
SELECT *, CASE WHEN is_start IS NULL THEN 'no_type' ELSE 'no_time' END AS reason
FROM ride_events
WHERE is_start IS NULL OR event_time IS NULL
