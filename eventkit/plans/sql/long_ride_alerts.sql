-- STARTs with no END of the ride in [start, start + 2 h).
WITH e AS (SELECT * FROM ride_events WHERE is_start IS NOT NULL AND event_time IS NOT NULL),
s AS (
  SELECT ride_id, event_time AS start_time,
         arg_min((start_lon, start_lat, end_lon, end_lat),
                 (start_lon IS NULL, start_lon, start_lat IS NULL, start_lat,
                  end_lon IS NULL, end_lon, end_lat IS NULL, end_lat)) AS c
  FROM e WHERE is_start GROUP BY ride_id, event_time)
SELECT ride_id, start_time, c[1] AS start_lon, c[2] AS start_lat, c[3] AS end_lon, c[4] AS end_lat
FROM s
WHERE NOT EXISTS (
  SELECT 1 FROM e x
  WHERE x.ride_id = s.ride_id AND NOT x.is_start
    AND x.event_time >= s.start_time
    AND epoch_us(x.event_time) < epoch_us(s.start_time) + 7200000000)
