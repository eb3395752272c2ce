SELECT window_start, count(DISTINCT surplus_id) AS surplus_stations,
       count(DISTINCT deficit_id) AS deficit_stations
FROM station_pairs
GROUP BY ALL
