SELECT * EXCLUDE (received_at), observed_at::DATE AS observed_date
FROM read_status
WHERE observed_at BETWEEN received_at - INTERVAL 30 DAY AND received_at
  AND station_id IN (SELECT station_id FROM stations)
  AND bikes >= 0 AND docks >= 0
