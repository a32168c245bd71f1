-- Per click, the user's next event of any type decides.
WITH e AS (
  SELECT DISTINCT user_id, ts, event_type FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
), n AS (
  SELECT *, lead(ts) OVER w AS next_time, lead(event_type) OVER w AS next_type
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_type)
)
SELECT user_id, ts AS click_time,
       CASE WHEN next_time IS NULL OR next_time >= ts + INTERVAL 2 HOUR THEN 'timed_out'
            WHEN next_type = 'purchase' THEN 'matched' ELSE 'broken' END AS status,
       next_time
FROM n WHERE event_type = 'click'
