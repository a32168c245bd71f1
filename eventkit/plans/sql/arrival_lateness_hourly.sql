-- Per UTC arrival hour: rows, late rows and the greatest delay in ms.
SELECT to_timestamp((epoch_us(arrival_time) // 3600000000) * 3600) AS hour,
       count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(event_time) > 60000000) AS n_late,
       max(trunc((epoch_us(arrival_time) - epoch_us(event_time)) / 1000))::BIGINT AS max_delay_ms
FROM ride_events
GROUP BY 1
