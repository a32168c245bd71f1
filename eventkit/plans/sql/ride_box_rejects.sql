-- Events that fail the box test, with the failing endpoint.
WITH t AS (
  SELECT ride_id, is_start, event_time,
         start_lon IS NULL OR start_lat IS NULL OR end_lon IS NULL OR end_lat IS NULL AS any_null,
         coalesce(CAST(start_lon AS DOUBLE) BETWEEN -74.25 AND -73.625
                  AND CAST(start_lat AS DOUBLE) BETWEEN 40.5 AND 41.0, false) AS s_in,
         coalesce(CAST(end_lon AS DOUBLE) BETWEEN -74.25 AND -73.625
                  AND CAST(end_lat AS DOUBLE) BETWEEN 40.5 AND 41.0, false) AS e_in
  FROM ride_events)
SELECT ride_id, is_start, event_time,
       CASE WHEN any_null THEN 'null_point'
            WHEN NOT s_in AND NOT e_in THEN 'both_outside'
            WHEN NOT s_in THEN 'start_outside'
            ELSE 'end_outside' END AS reason
FROM t
WHERE NOT (s_in AND e_in)
