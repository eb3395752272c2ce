SELECT window_start, station_id, role, target AS quota, count(*) AS partners
FROM opposite_stations
WHERE distance <= 1
GROUP BY ALL
