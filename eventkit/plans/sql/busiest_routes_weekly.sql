-- Routes are pairs of cells; the first ten of each week by distinct rides.
WITH b AS (
  SELECT ride_id, CAST(date_trunc('week', event_time) AS DATE) AS week,
         start_lon::DOUBLE AS x0, start_lat::DOUBLE AS y0, end_lon::DOUBLE AS x1, end_lat::DOUBLE AS y1
  FROM ride_events WHERE is_start AND event_time IS NOT NULL
), r AS (
  SELECT week,
         (least(floor((x0 + 74.25) * 1024), 639) + 640 * least(floor((y0 - 40.5) * 1024), 511))::INT AS start_cell,
         (least(floor((x1 + 74.25) * 1024), 639) + 640 * least(floor((y1 - 40.5) * 1024), 511))::INT AS end_cell,
         count(DISTINCT ride_id) AS n_rides
  FROM b
  WHERE x0 BETWEEN -74.25 AND -73.625 AND x1 BETWEEN -74.25 AND -73.625
    AND y0 BETWEEN 40.5 AND 41.0 AND y1 BETWEEN 40.5 AND 41.0
  GROUP BY ALL
)
SELECT week, (row_number() OVER (PARTITION BY week ORDER BY n_rides DESC, start_cell, end_cell))::INT AS rank,
       start_cell, end_cell, n_rides
FROM r QUALIFY rank <= 10
