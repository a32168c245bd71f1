-- STARTs on which the timer alerts and the sequence timeouts disagree.
WITH e AS (
  SELECT DISTINCT ride_id, is_start, event_time FROM ride_events
  WHERE is_start IS NOT NULL AND event_time IS NOT NULL),
a AS (
  SELECT s.ride_id, s.event_time AS start_time FROM e s
  WHERE s.is_start AND NOT EXISTS (
    SELECT 1 FROM e x WHERE x.ride_id = s.ride_id AND NOT x.is_start AND x.event_time >= s.event_time
      AND epoch_us(x.event_time) < epoch_us(s.event_time) + 7200000000)),
n AS (
  SELECT ride_id, is_start, event_time, lead(event_time) OVER w AS next_time
  FROM e WINDOW w AS (PARTITION BY ride_id ORDER BY event_time, is_start DESC)),
t AS (
  SELECT ride_id, event_time AS start_time FROM n
  WHERE is_start AND (next_time IS NULL OR epoch_us(next_time) >= epoch_us(event_time) + 7200000000))
SELECT coalesce(a.ride_id, t.ride_id) AS ride_id, coalesce(a.start_time, t.start_time) AS start_time,
       CASE WHEN t.ride_id IS NULL THEN 'alert_only' ELSE 'timeout_only' END AS side
FROM a FULL OUTER JOIN t ON a.ride_id = t.ride_id AND a.start_time = t.start_time
WHERE a.ride_id IS NULL OR t.ride_id IS NULL
