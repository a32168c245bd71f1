-- Cells with more than 20 pickups or drop-offs in a sliding window.
WITH p AS (
  SELECT is_start, epoch_us(event_time) AS us,
         CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon,
         CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS lat
  FROM ride_events
  WHERE is_start IS NOT NULL AND event_time IS NOT NULL
    AND CAST(start_lon AS DOUBLE) BETWEEN -74.25 AND -73.625 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
    AND CAST(end_lon AS DOUBLE) BETWEEN -74.25 AND -73.625 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0),
w AS (
  SELECT CAST(least(floor((lon + 74.25) * 1024), 639) + 640 * least(floor((lat - 40.5) * 1024), 511) AS INTEGER) AS cell_id,
         is_start, (us // 300000000 + 1 + i) * 300000 AS window_end_ms
  FROM p, (SELECT unnest([0, 1, 2]) AS i) k)
SELECT -74.25 + (CAST(cell_id % 640 AS DOUBLE) + 0.5) / 1024.0 AS lon,
       40.5 + (CAST(cell_id // 640 AS DOUBLE) + 0.5) / 1024.0 AS lat,
       CAST(window_end_ms AS BIGINT) AS window_end_ms, is_start, count(*) AS cnt
FROM w GROUP BY cell_id, is_start, window_end_ms
HAVING count(*) > 20
