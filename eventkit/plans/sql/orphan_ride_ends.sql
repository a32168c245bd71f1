-- Rides with END rows and no START row.
SELECT ride_id,
       count(*) FILTER (WHERE NOT is_start) AS n_end_rows,
       min(event_time) FILTER (WHERE NOT is_start) AS first_end_time,
       max(event_time) FILTER (WHERE NOT is_start) AS last_end_time
FROM ride_events
WHERE is_start IS NOT NULL AND event_time IS NOT NULL
GROUP BY ride_id
HAVING count(*) FILTER (WHERE is_start) = 0 AND count(*) FILTER (WHERE NOT is_start) > 0
