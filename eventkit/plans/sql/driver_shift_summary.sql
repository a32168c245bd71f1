-- Per driver and UTC day: rides picked up and dropped off, first pickup, last drop-off.
SELECT driver_id, CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(DISTINCT CASE WHEN is_start THEN ride_id END) AS n_rides,
       count(DISTINCT CASE WHEN NOT is_start THEN ride_id END) AS n_dropoffs,
       min(CASE WHEN is_start THEN event_time END) AS first_pickup,
       max(CASE WHEN NOT is_start THEN event_time END) AS last_dropoff
FROM ride_events
WHERE is_start IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
