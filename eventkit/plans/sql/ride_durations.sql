-- First pickup, first drop-off at or after it, and distinct time counts per ride.
WITH e AS (
  SELECT DISTINCT ride_id, is_start, event_time FROM ride_events
  WHERE is_start IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT ride_id, min(event_time) AS start_time FROM e WHERE is_start GROUP BY ride_id),
r AS (
  SELECT s.ride_id, s.start_time,
         (SELECT min(x.event_time) FROM e x
          WHERE x.ride_id = s.ride_id AND NOT x.is_start AND x.event_time >= s.start_time) AS end_time,
         (SELECT count(*) FROM e x WHERE x.ride_id = s.ride_id AND x.is_start) AS n_starts,
         (SELECT count(*) FROM e x WHERE x.ride_id = s.ride_id AND NOT x.is_start) AS n_ends
  FROM s)
SELECT ride_id, start_time, end_time,
       trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000)::BIGINT AS duration_ms,
       n_starts, n_ends
FROM r
