SELECT *
FROM read_status
WHERE observed_at BETWEEN TIMESTAMP '2014-05-01 00:01:00' AND TIMESTAMP '2014-07-31 12:00:00'
