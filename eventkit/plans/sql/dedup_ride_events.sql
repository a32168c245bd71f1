-- One copy of each distinct row.
SELECT DISTINCT ride_id, is_start, event_time, start_lon, start_lat, end_lon, end_lat,
       passenger_cnt, taxi_id, driver_id, arrival_time
FROM ride_events
