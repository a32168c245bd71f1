-- Rides with two or more distinct START times.
SELECT ride_id, count(DISTINCT event_time) AS n_starts,
       min(event_time) AS first_start_time, max(event_time) AS last_start_time
FROM ride_events
WHERE is_start AND event_time IS NOT NULL
GROUP BY ride_id
HAVING count(DISTINCT event_time) >= 2
