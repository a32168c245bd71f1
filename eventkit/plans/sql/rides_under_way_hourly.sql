-- Every ride is cut at the hours that it touches; counts change only where one starts.
WITH e AS (
  SELECT DISTINCT ride_id, is_start, event_time AS t FROM ride_events
  WHERE is_start IS NOT NULL AND event_time IS NOT NULL
), s AS (
  SELECT ride_id, min(t) AS t0 FROM e WHERE is_start GROUP BY ride_id
), r AS (
  SELECT s.ride_id, t0, min(e.t) AS t1 FROM s JOIN e USING (ride_id)
  WHERE NOT e.is_start AND e.t >= t0 GROUP BY ALL
), p AS (
  SELECT h AS hour, greatest(t0, h) AS a, least(t1, h + INTERVAL 1 HOUR) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', t0), t1, INTERVAL 1 HOUR)) AS h FROM r WHERE t1 > t0)
  WHERE h < t1
), c AS (
  SELECT hour, a AS t, 1 AS n FROM p UNION ALL SELECT hour, b, -1 FROM p
), k AS (
  SELECT hour, sum(n) OVER (PARTITION BY hour ORDER BY t, n) AS rides FROM c
)
SELECT hour, peak_rides, avg_rides
FROM (SELECT hour, max(rides)::BIGINT AS peak_rides FROM k GROUP BY hour)
JOIN (SELECT hour, sum(epoch_us(b) - epoch_us(a)) / 3600000000.0 AS avg_rides FROM p GROUP BY hour) USING (hour)
