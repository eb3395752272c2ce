SELECT *, date_trunc('hour', observed_at - INTERVAL 1 MINUTE) + INTERVAL 1 MINUTE AS window_start
FROM read_status
WHERE observed_at <= window_start + INTERVAL 59 MINUTE
  AND window_start >= TIMESTAMP '2014-05-01 00:01:00'
  AND window_start < TIMESTAMP '2014-07-31 11:59:00'
