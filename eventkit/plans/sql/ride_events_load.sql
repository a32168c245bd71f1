-- Every ride event, unchanged.
SELECT ride_id, is_start, event_time, start_lon, start_lat, end_lon, end_lat
FROM ride_events
