-- Every START's status under START-then-END-within-two-hours.
WITH e AS (
  SELECT DISTINCT ride_id, is_start, event_time FROM ride_events
  WHERE is_start IS NOT NULL AND event_time IS NOT NULL),
n AS (
  SELECT ride_id, is_start, event_time,
         lead(event_time) OVER w AS next_time, lead(is_start) OVER w AS next_is_start
  FROM e WINDOW w AS (PARTITION BY ride_id ORDER BY event_time, is_start DESC))
SELECT ride_id, event_time AS start_time,
       CASE WHEN next_time IS NULL OR epoch_us(next_time) >= epoch_us(event_time) + 7200000000 THEN 'timed_out'
            WHEN NOT next_is_start THEN 'matched' ELSE 'broken' END AS status,
       next_time
FROM n WHERE is_start
