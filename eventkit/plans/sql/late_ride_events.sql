-- Usable events that a 60 s watermark advanced in arrival order would drop
-- from at least one closed window.
WITH u AS (
  SELECT ride_id, is_start, event_time, arrival_time FROM ride_events
  WHERE is_start IS NOT NULL AND event_time IS NOT NULL
    AND CAST(start_lon AS DOUBLE) BETWEEN -74.25 AND -73.625 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
    AND CAST(end_lon AS DOUBLE) BETWEEN -74.25 AND -73.625 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0),
a AS (SELECT arrival_time, max(epoch_us(event_time)) AS m FROM u GROUP BY arrival_time),
p AS (
  SELECT arrival_time,
         max(m) OVER (ORDER BY arrival_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM a),
x AS (
  SELECT u.ride_id, u.is_start, u.event_time, u.arrival_time, p.prior,
         epoch_us(u.event_time) AS us,
         (epoch_us(u.event_time) // 300000000 + 1) * 300000000 AS e0,
         p.prior - 60000000 AS w
  FROM u JOIN p ON u.arrival_time = p.arrival_time)
SELECT ride_id, is_start, event_time, arrival_time,
       CAST(least(3, (w - e0) // 300000000 + 1) AS INTEGER) AS closed_windows,
       CAST(trunc((prior - us) / 1000) AS BIGINT) AS lateness_ms
FROM x
WHERE w >= e0
