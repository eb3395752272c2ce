SELECT station_id, station_id IN (SELECT station_id FROM stations) AS listed,
       count(received_at) AS readings,
       count(*) FILTER (contains(state, 'Active')) AS active,
       count(*) FILTER (contains(state, 'Active') AND state <> 'Active') AS loosely_active,
       count(received_at) - count(observed_at) AS no_time,
       count(*) FILTER (observed_at > received_at) AS future_time,
       count(*) FILTER (received_at > observed_at + INTERVAL 1 HOUR) AS late,
       count(received_at) - count(*) FILTER (bikes >= 0 AND docks >= 0) AS bad_counts,
       count(observed_at) - count(DISTINCT observed_at) AS repeats
FROM (SELECT station_id FROM stations UNION SELECT station_id FROM station_status)
LEFT JOIN read_status USING (station_id)
GROUP BY station_id
