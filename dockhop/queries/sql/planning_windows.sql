SELECT window_start, window_start + INTERVAL 59 MINUTE AS window_end
FROM range(TIMESTAMP '2014-05-01 00:01:00', TIMESTAMP '2014-07-31 11:59:00', INTERVAL 1 HOUR)
    AS starts(window_start)
