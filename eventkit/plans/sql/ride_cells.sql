-- Each typed event with the grid cell of its own point.
WITH p AS (
  SELECT ride_id, is_start, event_time,
         CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon,
         CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS lat
  FROM ride_events WHERE is_start IS NOT NULL)
SELECT ride_id,
       CASE WHEN lon BETWEEN -74.25 AND -73.625 AND lat BETWEEN 40.5 AND 41.0
            THEN CAST(least(floor((lon + 74.25) * 1024), 639) + 640 * least(floor((lat - 40.5) * 1024), 511) AS INTEGER)
       END AS cell_id,
       is_start, event_time
FROM p
