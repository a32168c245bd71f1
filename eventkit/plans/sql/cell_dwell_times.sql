-- Completed rides per pickup cell and UTC hour of the first pickup, with their
-- average and longest duration (first pickup to first drop-off at or after it).
WITH e AS (
  SELECT DISTINCT ride_id, is_start, event_time FROM ride_events
  WHERE is_start IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT ride_id, min(event_time) AS start_time FROM e WHERE is_start GROUP BY ride_id),
d AS (
  SELECT s.ride_id, s.start_time,
         (SELECT min(x.event_time) FROM e x
          WHERE x.ride_id = s.ride_id AND NOT x.is_start AND x.event_time >= s.start_time) AS end_time
  FROM s),
c AS (
  SELECT ride_id, event_time AS start_time,
         min(CAST(least(floor((CAST(start_lon AS DOUBLE) + 74.25) * 1024), 639)
                  + 640 * least(floor((CAST(start_lat AS DOUBLE) - 40.5) * 1024), 511) AS INTEGER)) AS cell_id
  FROM ride_events
  WHERE is_start AND event_time IS NOT NULL
    AND CAST(start_lon AS DOUBLE) BETWEEN -74.25 AND -73.625 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
  GROUP BY 1, 2)
SELECT c.cell_id, to_timestamp((epoch_us(d.start_time) // 3600000000) * 3600) AS hour,
       count(*) AS n_rides,
       avg(trunc((epoch_us(d.end_time) - epoch_us(d.start_time)) / 1000)) AS avg_duration_ms,
       max(trunc((epoch_us(d.end_time) - epoch_us(d.start_time)) / 1000))::BIGINT AS max_duration_ms
FROM d JOIN c ON d.ride_id = c.ride_id AND d.start_time = c.start_time
WHERE d.end_time IS NOT NULL
GROUP BY 1, 2
