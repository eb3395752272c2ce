SELECT window_start, station_id, count(*) AS readings,
       min(bikes) AS min_bikes, max(bikes) AS max_bikes,
       min(docks) AS min_docks, max(docks) AS max_docks,
       avg(bikes + docks) AS mean_size,
       max_bikes / nullif(mean_size, 0) AS pct_bikes, max_docks / nullif(mean_size, 0) AS pct_docks
FROM active_readings
GROUP BY window_start, station_id
