-- Hourly pickups, drop-offs and net flow per cell, for cleansed rides.
WITH p AS (
  SELECT is_start, event_time,
         CAST(CASE WHEN is_start THEN start_lon ELSE end_lon END AS DOUBLE) AS lon,
         CAST(CASE WHEN is_start THEN start_lat ELSE end_lat END AS DOUBLE) AS lat
  FROM ride_events
  WHERE is_start IS NOT NULL AND event_time IS NOT NULL
    AND CAST(start_lon AS DOUBLE) BETWEEN -74.25 AND -73.625 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
    AND CAST(end_lon AS DOUBLE) BETWEEN -74.25 AND -73.625 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0)
SELECT CAST(least(floor((lon + 74.25) * 1024), 639) + 640 * least(floor((lat - 40.5) * 1024), 511) AS INTEGER) AS cell_id,
       to_timestamp((epoch_us(event_time) // 3600000000) * 3600) AS hour,
       count(*) FILTER (WHERE is_start) AS pickups,
       count(*) FILTER (WHERE NOT is_start) AS dropoffs,
       count(*) FILTER (WHERE is_start) - count(*) FILTER (WHERE NOT is_start) AS net
FROM p GROUP BY 1, 2
