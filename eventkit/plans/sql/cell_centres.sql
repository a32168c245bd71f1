-- Centre and event count of every cell holding an event.
WITH p AS (
  SELECT CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon,
         CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS lat
  FROM ride_events WHERE is_start IS NOT NULL),
c AS (
  SELECT CAST(least(floor((lon + 74.25) * 1024), 639) + 640 * least(floor((lat - 40.5) * 1024), 511) AS INTEGER) AS cell_id
  FROM p WHERE lon BETWEEN -74.25 AND -73.625 AND lat BETWEEN 40.5 AND 41.0)
SELECT cell_id,
       -74.25 + (CAST(cell_id % 640 AS DOUBLE) + 0.5) / 1024.0 AS lon,
       40.5 + (CAST(cell_id // 640 AS DOUBLE) + 0.5) / 1024.0 AS lat,
       count(*) AS n_events
FROM c GROUP BY cell_id
