WITH e AS (
  SELECT DISTINCT taxi_id, is_start, event_time FROM ride_events
  WHERE taxi_id IS NOT NULL AND is_start IS NOT NULL AND event_time IS NOT NULL
), n AS (
  SELECT *, lead(event_time) OVER w AS next_time, lead(is_start) OVER w AS next_start
  FROM e WINDOW w AS (PARTITION BY taxi_id ORDER BY event_time, is_start DESC)
), g AS (
  SELECT taxi_id, CAST(event_time AS DATE) AS day, epoch_us(next_time) - epoch_us(event_time) AS us
  FROM n WHERE NOT is_start AND next_start
)
SELECT taxi_id, day, count(*) AS n_gaps, avg(us / 1e6) AS avg_idle_s, max(us / 1e6) AS max_idle_s
FROM g GROUP BY taxi_id, day
