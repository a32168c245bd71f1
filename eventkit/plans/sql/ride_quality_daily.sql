-- Daily defect counts by UTC day of arrival.
WITH g AS (
  SELECT ride_id, is_start, event_time, start_lon, start_lat, end_lon, end_lat,
         passenger_cnt, taxi_id, driver_id, arrival_time, count(*) AS n
  FROM ride_events
  GROUP BY ALL)
SELECT CAST(timezone('UTC', arrival_time) AS DATE) AS day,
       sum(n)::BIGINT AS n_rows,
       sum(n - 1)::BIGINT AS n_repeats,
       sum(CASE WHEN is_start IS NULL THEN n ELSE 0 END)::BIGINT AS n_no_type,
       sum(CASE WHEN event_time IS NULL THEN n ELSE 0 END)::BIGINT AS n_no_time,
       sum(CASE WHEN coalesce(CAST(start_lon AS DOUBLE) BETWEEN -74.25 AND -73.625
                 AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0
                 AND CAST(end_lon AS DOUBLE) BETWEEN -74.25 AND -73.625
                 AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0, false)
                THEN 0 ELSE n END)::BIGINT AS n_outside,
       sum(CASE WHEN epoch_us(arrival_time) - epoch_us(event_time) > 60000000 THEN n ELSE 0 END)::BIGINT AS n_late
FROM g
GROUP BY 1
