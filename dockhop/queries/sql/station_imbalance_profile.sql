SELECT station_id, if(isodow(window_start) >= 6, 'weekend', 'weekday') AS day_type,
       hour(window_start)::INTEGER AS hour_of_day, count(*) AS windows,
       count(*) FILTER (surplus > 0) AS surplus_windows,
       count(*) FILTER (deficit > 0) AS deficit_windows,
       avg(coalesce(surplus - deficit, 0)) AS mean_net_target
FROM station_occupancy LEFT JOIN station_targets USING (window_start, station_id)
GROUP BY ALL
